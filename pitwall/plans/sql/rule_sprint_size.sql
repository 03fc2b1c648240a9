SELECT race_id, CAST(count(*) AS BIGINT) AS positioned_count FROM stg_sprint_results
WHERE sprint_position IS NOT NULL AND sprint_position <> '' GROUP BY race_id HAVING count(*) > 22
