WITH staged AS (SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS staged_count FROM stg_pit_stops
                GROUP BY race_id, driver_id)
SELECT coalesce(p.race_id, s.race_id) AS race_id, coalesce(p.driver_id, s.driver_id) AS driver_id,
       p.pit_stop_count AS rollup_count, s.staged_count
FROM pit_stop_rollup p FULL OUTER JOIN staged s ON p.race_id = s.race_id AND p.driver_id = s.driver_id
WHERE p.pit_stop_count IS DISTINCT FROM s.staged_count OR p.pit_stop_count IS NULL OR s.staged_count IS NULL
