SELECT race_result_id, race_id, driver_id FROM stg_results
WHERE race_fastest_lap IS NOT NULL AND race_fastest_lap_time_milliseconds IS NULL
