WITH numbered AS (
    SELECT l.race_id, l.driver_id, l.lap_number,
           CASE WHEN NOT l.is_anomalous_lap THEN l.lap_time_milliseconds END AS ms,
           1 + (SELECT count(DISTINCT p.lap_number) FROM stg_pit_stops p
                WHERE p.race_id IS NOT DISTINCT FROM l.race_id AND p.driver_id IS NOT DISTINCT FROM l.driver_id
                  AND p.lap_number < l.lap_number) AS stint
    FROM stg_lap_times l WHERE l.lap_number IS NOT NULL
)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint_number, min(lap_number) AS first_lap_number,
       max(lap_number) AS last_lap_number, count(*) AS lap_count, min(ms) AS best_lap_time_milliseconds,
       avg(ms) AS avg_lap_time_milliseconds,
       round(CASE WHEN count(ms) > 1 THEN
             CAST(count(ms) * sum(lap_number * ms) - sum(lap_number) FILTER (ms IS NOT NULL) * sum(ms) AS DOUBLE)
             / CAST(count(ms) * sum(lap_number * lap_number) FILTER (ms IS NOT NULL)
                    - (sum(lap_number) FILTER (ms IS NOT NULL)) ** 2 AS DOUBLE) END, 3) AS lap_time_trend
FROM numbered GROUP BY race_id, driver_id, stint
