WITH pairs AS (
    SELECT coalesce(a.race_id, r.race_id) AS race_id,
           coalesce(a.driver_id, r.driver_id) AS driver_id,
           a.laps_from_lap_times,
           r.race_laps_completed AS laps_from_results,
           a.best_lap_time_milliseconds, a.avg_lap_time_milliseconds, a.total_lap_time_milliseconds,
           a.best_lap_position, a.worst_lap_position, a.avg_lap_position,
           CASE WHEN a.ingestion_timestamp IS NULL THEN coalesce(r.ingestion_timestamp, {as_of})
                WHEN r.ingestion_timestamp IS NULL THEN a.ingestion_timestamp
                WHEN a.ingestion_timestamp > r.ingestion_timestamp THEN a.ingestion_timestamp
                ELSE r.ingestion_timestamp END AS ingestion_timestamp
    FROM lap_rollup a
    FULL OUTER JOIN stg_results r ON a.race_id = r.race_id AND a.driver_id = r.driver_id
)
SELECT md5(concat_ws('-', md5(CAST(race_id AS VARCHAR)), md5(CAST(driver_id AS VARCHAR)))) AS race_driver_surrogate_key,
       md5(CAST(race_id AS VARCHAR)) AS race_surrogate_key,
       race_id,
       md5(CAST(driver_id AS VARCHAR)) AS driver_surrogate_key,
       driver_id,
       laps_from_lap_times, laps_from_results,
       best_lap_time_milliseconds, avg_lap_time_milliseconds, total_lap_time_milliseconds,
       best_lap_position, worst_lap_position, avg_lap_position,
       ingestion_timestamp,
       CASE WHEN laps_from_lap_times IS NULL AND laps_from_results IS NOT NULL THEN 'only_results'
            WHEN laps_from_lap_times IS NOT NULL AND laps_from_results IS NULL THEN 'only_lap_times'
            WHEN laps_from_lap_times IS NULL AND laps_from_results IS NULL THEN 'no_data'
            WHEN laps_from_lap_times = laps_from_results THEN 'match'
            WHEN abs(laps_from_lap_times - laps_from_results) <= 5 THEN 'small_mismatch'
            ELSE 'large_mismatch' END AS lap_match_category,
       (laps_from_lap_times IS NOT NULL AND laps_from_results IS NOT NULL
        AND laps_from_lap_times <> laps_from_results) AS lap_data_mismatch_flag
FROM pairs
