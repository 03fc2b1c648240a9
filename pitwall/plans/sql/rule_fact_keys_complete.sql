SELECT race_id, driver_id, season_key, circuit_key FROM fct_race_results
WHERE (race_id IS NOT NULL AND race_key IS NULL) OR (driver_id IS NOT NULL AND driver_key IS NULL)
   OR (constructor_id IS NOT NULL AND constructor_key IS NULL) OR (race_status_id IS NOT NULL AND status_key IS NULL)
   OR (race_key IS NOT NULL AND (season_key IS NULL OR circuit_key IS NULL))
