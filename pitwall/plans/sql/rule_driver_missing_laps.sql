SELECT r.race_result_id, r.race_id, r.driver_id, CAST(0 AS BIGINT) AS lap_count
FROM stg_results r
WHERE NOT EXISTS (SELECT 1 FROM stg_lap_times l WHERE l.race_id = r.race_id AND l.driver_id = r.driver_id)
