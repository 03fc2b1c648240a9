SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS row_count
FROM stg_sprint_results GROUP BY race_id, driver_id HAVING count(*) > 1
