SELECT race_year, race_round, CAST(count(*) AS BIGINT) AS row_count
FROM stg_races GROUP BY race_year, race_round HAVING count(*) > 1
