SELECT 'circuit_altitude' AS rule_name, circuit_id AS natural_id FROM dim_circuits
WHERE altitude_category IS DISTINCT FROM (CASE WHEN altitude_meters IS NULL THEN 'UNKNOWN'
          WHEN altitude_meters < 200 THEN 'LOW' WHEN altitude_meters <= 800 THEN 'MEDIUM' ELSE 'HIGH' END)
   OR is_high_altitude_circuit IS DISTINCT FROM coalesce(altitude_meters >= 1000, false)
UNION ALL
SELECT 'circuit_hemisphere', circuit_id FROM dim_circuits
WHERE latitude IS NOT NULL AND hemisphere IS DISTINCT FROM (CASE WHEN latitude >= 0 THEN 'NORTH' ELSE 'SOUTH' END)
UNION ALL
SELECT 'driver_birthdate', driver_id FROM dim_drivers
WHERE (date_of_birth IS NOT NULL AND (birth_year IS DISTINCT FROM year(date_of_birth)
                                      OR birth_decade IS DISTINCT FROM year(date_of_birth) // 10 * 10))
   OR date_of_birth > CAST({as_of} AS DATE)
   OR (date_of_birth IS NULL AND (birth_year IS NOT NULL OR birth_decade IS NOT NULL))
UNION ALL
SELECT 'driver_names', driver_id FROM dim_drivers
WHERE driver_full_name IS DISTINCT FROM (driver_forename || ' ' || driver_surname)
   OR driver_display_name IS DISTINCT FROM (substring(driver_forename, 1, 1) || '. ' || driver_surname)
UNION ALL
SELECT 'race_calendar', race_id FROM dim_races
WHERE (race_date IS NOT NULL AND (race_weekday_name IS DISTINCT FROM strftime(race_date, '%a')
                                  OR race_month_number IS DISTINCT FROM month(race_date)
                                  OR race_month_name IS DISTINCT FROM strftime(race_date, '%b')))
   OR (race_date IS NULL AND (race_weekday_name IS NOT NULL OR race_month_number IS NOT NULL
                              OR race_month_name IS NOT NULL))
UNION ALL
SELECT 'race_display_name', race_id FROM dim_races
WHERE race_display_name IS DISTINCT FROM (CAST(race_year AS VARCHAR) || ' - ' || race_name)
UNION ALL
SELECT 'race_datetime', race_id FROM dim_races
WHERE race_date IS NOT NULL AND (race_datetime_utc IS NULL OR race_datetime_utc IS DISTINCT FROM
      CAST(race_date AS TIMESTAMP) + CAST(coalesce(race_time_of_day, '00:00:00') AS INTERVAL))
UNION ALL
SELECT 'season_era', CAST(season_year AS BIGINT) FROM dim_seasons
WHERE season_era IS DISTINCT FROM (CASE WHEN season_year < 1990 THEN 'CLASSIC' WHEN season_year <= 2013 THEN 'MODERN'
                                        ELSE 'HYBRID_ERA' END)
UNION ALL
SELECT 'season_name_decade', CAST(season_year AS BIGINT) FROM dim_seasons
WHERE season_name IS DISTINCT FROM ('Season ' || CAST(season_year AS VARCHAR))
   OR season_decade IS DISTINCT FROM season_year // 10 * 10
