WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop
                                 ORDER BY ingestion_timestamp DESC NULLS LAST, milliseconds ASC NULLS LAST,
                                          lap ASC NULLS LAST) AS pick
    FROM pit_stops
)
SELECT md5(concat_ws('-', coalesce(CAST(raceId AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(driverId AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(stop AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS pit_stop_surrogate_key,
       md5(coalesce(CAST(raceId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS race_surrogate_key,
       raceId AS race_id,
       md5(coalesce(CAST(driverId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS driver_surrogate_key,
       driverId AS driver_id,
       stop AS stop_number,
       lap AS lap_number,
       strftime(try_strptime(time, '%H:%M:%S'), '%H:%M:%S') AS pit_stop_time_of_day,
       milliseconds AS pit_stop_duration_milliseconds,
       ingestion_timestamp
FROM ranked
WHERE pick = 1
