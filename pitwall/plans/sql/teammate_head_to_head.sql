WITH sessions AS (
    SELECT race_id, driver_id, qualifying_position AS grid, best_qualifying_time_milliseconds AS lap FROM qualifying_best
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
                               ORDER BY ingestion_timestamp DESC NULLS LAST, qualify_id DESC NULLS LAST) = 1
), entries AS (
    SELECT c.race_year, r.race_id, r.driver_id, r.constructor_id, r.race_final_position_order AS finish,
           coalesce(r.race_points, 0) AS points, s.grid, s.lap
    FROM stg_results r JOIN stg_races c ON c.race_id = r.race_id AND c.race_year IS NOT NULL
    LEFT JOIN sessions s ON s.race_id = r.race_id AND s.driver_id = r.driver_id
)
SELECT a.race_year, a.constructor_id, a.driver_id, b.driver_id AS teammate_id, count(*) AS races_together,
       count(*) FILTER (a.finish < b.finish) AS driver_finished_ahead,
       count(*) FILTER (b.finish < a.finish) AS teammate_finished_ahead,
       count(*) FILTER (a.grid < b.grid) AS driver_qualified_ahead,
       count(*) FILTER (b.grid < a.grid) AS teammate_qualified_ahead,
       CAST(sum(a.points) AS DECIMAL(13, 1)) AS driver_points, CAST(sum(b.points) AS DECIMAL(13, 1)) AS teammate_points,
       avg(a.lap - b.lap) AS avg_qualifying_gap_milliseconds
FROM entries a JOIN entries b ON b.race_id = a.race_id AND b.constructor_id = a.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
