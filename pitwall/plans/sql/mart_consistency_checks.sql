WITH recount AS (
    SELECT f.circuit_key, s.season_era, count(*) AS fact_rows, count(DISTINCT s.season_year) AS fact_seasons,
           count(DISTINCT s.season_decade) AS fact_decades
    FROM fct_race_results f LEFT JOIN dim_seasons s ON s.season_key = f.season_key
    GROUP BY f.circuit_key, s.season_era
), cm AS (
    SELECT m.*, coalesce(m.circuit_key, '') || '|' || coalesce(m.season_era, '') AS group_key
    FROM mart_circuit_performance m
), dm AS (
    SELECT m.*, coalesce(m.driver_key, '') || '|' || coalesce(CAST(m.season_year AS VARCHAR), '') AS group_key
    FROM mart_driver_racecraft m
)
SELECT 'circuit_mart_reconciles' AS rule_name, cm.group_key FROM cm
LEFT JOIN recount r ON r.circuit_key = cm.circuit_key AND r.season_era = cm.season_era
WHERE r.fact_rows IS NULL OR cm.driver_race_count IS DISTINCT FROM r.fact_rows
   OR cm.distinct_seasons_count IS DISTINCT FROM r.fact_seasons
   OR cm.distinct_decades_count IS DISTINCT FROM r.fact_decades
UNION ALL
SELECT 'circuit_mart_attributes', cm.group_key FROM cm LEFT JOIN dim_circuits d ON d.circuit_key = cm.circuit_key
WHERE d.circuit_key IS NULL
   OR coalesce(cm.circuit_name <> d.circuit_name, false) OR coalesce(cm.circuit_display_name <> d.circuit_display_name, false)
   OR coalesce(cm.circuit_country <> d.country, false) OR coalesce(cm.circuit_city <> d.city, false)
   OR coalesce(cm.altitude_meters <> d.altitude_meters, false) OR coalesce(cm.altitude_category <> d.altitude_category, false)
   OR coalesce(cm.is_high_altitude_circuit <> d.is_high_altitude_circuit, false)
   OR coalesce(cm.hemisphere <> d.hemisphere, false)
UNION ALL
SELECT 'circuit_mart_ranges', group_key FROM cm
WHERE coalesce(driver_race_count < 0, false) OR coalesce(distinct_seasons_count < 0, false)
   OR coalesce(distinct_decades_count < 0, false) OR coalesce(avg_pit_stops_per_entry < 0, false)
   OR coalesce(avg_best_lap_time_ms < 0, false)
   OR coalesce(gain_positions_ratio NOT BETWEEN 0 AND 1, false) OR coalesce(lose_positions_ratio NOT BETWEEN 0 AND 1, false)
   OR coalesce(points_finish_ratio NOT BETWEEN 0 AND 1, false) OR coalesce(pole_to_win_ratio NOT BETWEEN 0 AND 1, false)
   OR coalesce(dnf_ratio NOT BETWEEN 0 AND 1, false) OR coalesce(finished_ratio NOT BETWEEN 0 AND 1, false)
   OR coalesce(disqualified_ratio NOT BETWEEN 0 AND 1, false)
   OR coalesce(dnf_ratio, 0) + coalesce(finished_ratio, 0) + coalesce(disqualified_ratio, 0) > 1.000001
UNION ALL
SELECT 'driver_mart_attributes', dm.group_key FROM dm LEFT JOIN dim_drivers d ON d.driver_key = dm.driver_key
WHERE d.driver_key IS NULL OR dm.driver_full_name IS DISTINCT FROM d.driver_full_name
   OR dm.driver_display_name IS DISTINCT FROM d.driver_display_name
   OR dm.driver_code IS DISTINCT FROM coalesce(d.driver_code, 'NO DATA')
UNION ALL
SELECT 'driver_mart_ranges', group_key FROM dm
WHERE coalesce(races_count <= 0, false) OR coalesce(finish_ratio NOT BETWEEN 0 AND 1, false)
   OR coalesce(dnf_ratio NOT BETWEEN 0 AND 1, false) OR coalesce(points_finish_ratio NOT BETWEEN 0 AND 1, false)
   OR coalesce(salvage_ratio NOT BETWEEN 0 AND 1, false) OR coalesce(throw_away_ratio NOT BETWEEN 0 AND 1, false)
   OR coalesce(avg_points_per_race < 0, false)
