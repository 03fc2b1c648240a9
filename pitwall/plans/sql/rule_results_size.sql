SELECT race_id, CAST(count(*) AS BIGINT) AS positioned_count
FROM stg_results WHERE race_position IS NOT NULL GROUP BY race_id HAVING count(*) > 33
