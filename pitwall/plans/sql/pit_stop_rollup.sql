SELECT md5(concat_ws('-', md5(CAST(race_id AS VARCHAR)), md5(CAST(driver_id AS VARCHAR)))) AS race_driver_surrogate_key,
       md5(CAST(race_id AS VARCHAR)) AS race_surrogate_key,
       race_id,
       md5(CAST(driver_id AS VARCHAR)) AS driver_surrogate_key,
       driver_id,
       CAST(count(*) AS BIGINT) AS pit_stop_count,
       min(pit_stop_duration_milliseconds) AS best_pit_stop_duration_milliseconds,
       max(pit_stop_duration_milliseconds) AS worst_pit_stop_duration_milliseconds,
       CAST(sum(pit_stop_duration_milliseconds) AS DOUBLE) / nullif(count(pit_stop_duration_milliseconds), 0)
           AS avg_pit_stop_duration_milliseconds,
       CAST(sum(pit_stop_duration_milliseconds) AS BIGINT) AS total_pit_stop_duration_milliseconds,
       min(lap_number) AS first_pit_lap_number,
       max(lap_number) AS last_pit_lap_number,
       max(ingestion_timestamp) AS ingestion_timestamp
FROM stg_pit_stops
GROUP BY race_id, driver_id
