WITH published AS (
    SELECT 'drivers' AS championship, raceId AS race_id, driverId AS competitor_id,
           TRY_CAST(points AS DECIMAL(13, 1)) AS points, CAST(wins AS BIGINT) AS wins FROM drivers_standings
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId
                               ORDER BY ingestion_timestamp DESC NULLS LAST, driverStandingsId DESC NULLS LAST) = 1
    UNION ALL
    SELECT 'constructors', raceId, constructorId, TRY_CAST(points AS DECIMAL(13, 1)), CAST(wins AS BIGINT)
    FROM constructor_standings
    QUALIFY row_number() OVER (PARTITION BY raceId, constructorId
                               ORDER BY ingestion_timestamp DESC NULLS LAST, constructorStandingsId DESC NULLS LAST) = 1
), entries AS (
    SELECT r.race_id, c.race_year, coalesce(c.race_round, 1000000000) AS place, r.driver_id, r.constructor_id,
           coalesce(r.race_points, 0) AS points, CASE WHEN r.race_final_position_order = 1 THEN 1 ELSE 0 END AS win
    FROM stg_results r JOIN stg_races c ON c.race_id = r.race_id WHERE c.race_year IS NOT NULL
), competitors AS (
    SELECT 'drivers' AS championship, race_id, race_year, place, driver_id AS competitor_id, points, win FROM entries
    UNION ALL
    SELECT 'constructors', race_id, race_year, place, constructor_id, points, win FROM entries
), computed AS (
    SELECT n.championship, n.race_id, n.competitor_id, CAST(sum(e.points) AS DECIMAL(13, 1)) AS points,
           CAST(sum(e.win) AS BIGINT) AS wins
    FROM (SELECT DISTINCT championship, race_id, race_year, place, competitor_id FROM competitors) n
    JOIN competitors e ON e.championship = n.championship AND e.race_year = n.race_year
     AND e.competitor_id IS NOT DISTINCT FROM n.competitor_id AND (e.place, e.race_id) <= (n.place, n.race_id)
    GROUP BY ALL
)
SELECT coalesce(p.championship, c.championship) AS championship, coalesce(p.race_id, c.race_id) AS race_id,
       coalesce(p.competitor_id, c.competitor_id) AS competitor_id, p.points AS published_points,
       c.points AS computed_points, p.points - c.points AS points_gap, p.wins AS published_wins, c.wins AS computed_wins,
       CASE WHEN c.championship IS NULL THEN 'only_published' WHEN p.championship IS NULL THEN 'only_computed'
            WHEN p.points IS DISTINCT FROM c.points THEN 'points_differ'
            WHEN p.wins IS DISTINCT FROM c.wins THEN 'wins_differ' ELSE 'match' END AS standings_match_category
FROM published p FULL JOIN computed c ON p.championship = c.championship AND p.race_id IS NOT DISTINCT FROM c.race_id
 AND p.competitor_id IS NOT DISTINCT FROM c.competitor_id
