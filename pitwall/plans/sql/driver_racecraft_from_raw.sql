WITH f AS (
    SELECT f.*, s.season_year, s.season_era FROM fct_race_results f
    LEFT JOIN dim_seasons s ON s.season_key = f.season_key
), g AS (
    SELECT driver_key, season_year, season_era,
           CAST(count(*) AS BIGINT) AS races_count,
           CAST(sum(race_grid_position - race_final_position_order) AS DOUBLE)
               / nullif(count(race_grid_position - race_final_position_order), 0) AS avg_positions_gained,
           count(*) FILTER (WHERE status_outcome IN ('FINISHED', 'CLASSIFIED'))::DOUBLE / count(*) AS finish_ratio,
           count(*) FILTER (WHERE status_outcome = 'DNF')::DOUBLE / count(*) AS dnf_ratio,
           CAST(sum(race_points) AS DOUBLE) / nullif(count(race_points), 0) AS avg_points_per_race,
           count(*) FILTER (WHERE race_points > 0)::DOUBLE / count(*) AS points_finish_ratio,
           coalesce(count(*) FILTER (WHERE race_grid_position > 10 AND race_points > 0)::DOUBLE
               / nullif(count(*) FILTER (WHERE race_grid_position > 10), 0), 0.0) AS salvage_ratio,
           coalesce(count(*) FILTER (WHERE race_grid_position <= 5 AND race_points = 0)::DOUBLE
               / nullif(count(*) FILTER (WHERE race_grid_position <= 5), 0), 0.0) AS throw_away_ratio
    FROM f GROUP BY driver_key, season_year, season_era
)
SELECT g.driver_key, d.driver_full_name, d.driver_display_name, coalesce(d.driver_code, 'NO DATA') AS driver_code,
       g.season_year, g.season_era, g.races_count, g.avg_positions_gained, g.finish_ratio, g.dnf_ratio,
       g.avg_points_per_race, g.points_finish_ratio, g.salvage_ratio, g.throw_away_ratio
FROM g LEFT JOIN dim_drivers d ON d.driver_key = g.driver_key
ORDER BY d.driver_full_name ASC NULLS LAST, g.season_year DESC NULLS FIRST
