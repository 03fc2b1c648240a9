SELECT race_result_id, race_id, driver_id, race_status_id FROM stg_results
WHERE race_status_id NOT IN (SELECT status_id FROM stg_status)
