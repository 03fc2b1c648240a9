WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                                 ORDER BY ingestion_timestamp DESC NULLS LAST, milliseconds ASC NULLS LAST,
                                          position ASC NULLS LAST) AS pick
    FROM lap_times
)
SELECT md5(concat_ws('-', coalesce(CAST(raceId AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(driverId AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(lap AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS lap_time_surrogate_key,
       md5(coalesce(CAST(raceId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS race_surrogate_key,
       raceId AS race_id,
       md5(coalesce(CAST(driverId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS driver_surrogate_key,
       driverId AS driver_id,
       lap AS lap_number,
       position AS lap_position,
       milliseconds AS lap_time_milliseconds,
       coalesce(milliseconds > 600000, false) AS is_anomalous_lap,
       ingestion_timestamp
FROM ranked
WHERE pick = 1
