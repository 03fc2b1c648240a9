SELECT sprint_result_id, race_id, driver_id FROM stg_sprint_results
WHERE sprint_fastest_lap IS NOT NULL AND sprint_fastest_lap_time IS NULL
