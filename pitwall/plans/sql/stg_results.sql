WITH typed AS (
    SELECT *,
           CAST(TRY_CAST(trim(fastestLap, ' ') AS DECIMAL(15, 0)) AS INTEGER) AS fl,
           count(*) OVER (PARTITION BY raceId, driverId) AS copies,
           row_number() OVER (PARTITION BY raceId, driverId
                              ORDER BY coalesce(points, 0) DESC, coalesce(laps, 0) DESC, resultId) AS pick
    FROM results
)
SELECT md5(coalesce(CAST(resultId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS race_result_surrogate_key,
       resultId AS race_result_id,
       md5(coalesce(CAST(raceId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS race_surrogate_key,
       raceId AS race_id,
       md5(coalesce(CAST(driverId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS driver_surrogate_key,
       driverId AS driver_id,
       md5(coalesce(CAST(constructorId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS constructor_surrogate_key,
       constructorId AS constructor_id,
       md5(coalesce(CAST(statusId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS race_status_surrogate_key,
       statusId AS race_status_id,
       number AS car_number,
       grid AS race_grid_position,
       CAST(TRY_CAST(trim(position, ' ') AS DECIMAL(3, 0)) AS INTEGER) AS race_position,
       trim(positionText, ' ') AS race_position_label,
       positionOrder AS race_final_position_order,
       TRY_CAST(points AS DECIMAL(3, 1)) AS race_points,
       laps AS race_laps_completed,
       CAST(TRY_CAST(trim(milliseconds, ' ') AS DECIMAL(20, 0)) AS BIGINT) AS race_duration_milliseconds,
       CASE WHEN fl > laps THEN NULL ELSE fl END AS race_fastest_lap,
       coalesce(fl > laps, false) AS is_inconsistent_fastest_lap,
       rank AS race_fastest_lap_rank,
       {duration:fastestLapTime} AS race_fastest_lap_time_milliseconds,
       TRY_CAST(trim(fastestLapSpeed, ' ') AS DECIMAL(10, 3)) AS race_fastest_lap_top_speed,
       ingestion_timestamp,
       copies AS duplicate_race_result_count
FROM typed
WHERE pick = 1
