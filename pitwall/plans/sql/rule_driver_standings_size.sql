SELECT race_id, CAST(count(*) AS BIGINT) AS row_count FROM stg_driver_standings GROUP BY race_id HAVING count(*) > 30
