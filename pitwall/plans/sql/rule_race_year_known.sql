SELECT DISTINCT race_year FROM stg_races r
WHERE NOT EXISTS (SELECT 1 FROM stg_seasons s WHERE s.season_year = r.race_year)
