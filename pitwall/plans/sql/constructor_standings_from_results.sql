WITH entries AS (
    SELECT r.race_id, r.constructor_id, c.race_year, c.race_round, coalesce(r.race_points, 0) AS points,
           CASE WHEN r.race_final_position_order = 1 THEN 1 ELSE 0 END AS win
    FROM stg_results r JOIN stg_races c ON c.race_id = r.race_id WHERE c.race_year IS NOT NULL
), entrants AS (
    SELECT DISTINCT race_id, constructor_id, race_year, race_round FROM entries
), totals AS (
    SELECT n.race_id, n.constructor_id, n.race_year, n.race_round,
           CAST(sum(e.points) AS DECIMAL(13, 1)) AS points, CAST(sum(e.win) AS BIGINT) AS wins
    FROM entrants n JOIN entries e ON e.constructor_id = n.constructor_id AND e.race_year = n.race_year
     AND (coalesce(e.race_round, 1000000000), e.race_id) <= (coalesce(n.race_round, 1000000000), n.race_id)
    GROUP BY ALL
)
SELECT t.race_id, t.constructor_id, t.race_year, t.race_round, t.points AS constructor_points,
       CAST(1 + (SELECT count(*) FROM totals o WHERE o.race_id = t.race_id
                 AND (o.points > t.points OR o.points = t.points AND o.wins > t.wins)) AS INTEGER) AS constructor_position,
       t.wins AS constructor_wins
FROM totals t
