WITH newest AS (
    SELECT 'circuits' AS table_name, max(ingestion_timestamp) AS ts FROM circuits
    UNION ALL SELECT 'race_status', max(ingestion_timestamp) FROM race_status
    UNION ALL SELECT 'seasons', max(ingestion_timestamp) FROM seasons
    UNION ALL SELECT 'drivers', max(ingestion_timestamp) FROM drivers
    UNION ALL SELECT 'constructors', max(ingestion_timestamp) FROM constructors
    UNION ALL SELECT 'races', max(ingestion_timestamp) FROM races
    UNION ALL SELECT 'results', max(ingestion_timestamp) FROM results
    UNION ALL SELECT 'sprint_results', max(ingestion_timestamp) FROM sprint_results
    UNION ALL SELECT 'lap_times', max(ingestion_timestamp) FROM lap_times
    UNION ALL SELECT 'pit_stops', max(ingestion_timestamp) FROM pit_stops
    UNION ALL SELECT 'qualifying', max(ingestion_timestamp) FROM qualifying
    UNION ALL SELECT 'drivers_standings', max(ingestion_timestamp) FROM drivers_standings
), aged AS (
    SELECT table_name, ts, CAST(floor((epoch({as_of}) - epoch(ts)) / 3600) AS BIGINT) AS age_hours FROM newest
)
SELECT table_name, ts AS max_ingestion_timestamp, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 8760 THEN 'error' WHEN age_hours > 7200 THEN 'warn'
            ELSE 'pass' END AS freshness_status
FROM aged
