WITH q AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, driver_id
                                     ORDER BY ingestion_timestamp DESC NULLS LAST, qualify_id DESC) AS pick
        FROM qualifying_best) WHERE pick = 1
)
SELECT r.race_result_surrogate_key AS race_result_key,
       md5(concat_ws('-', r.race_surrogate_key, r.driver_surrogate_key)) AS race_driver_key,
       r.race_surrogate_key AS race_key,
       r.driver_surrogate_key AS driver_key,
       r.constructor_surrogate_key AS constructor_key,
       r.race_status_surrogate_key AS status_key,
       se.season_key, c.circuit_key,
       r.race_id, r.driver_id, r.constructor_id, r.race_status_id,
       r.car_number, r.race_grid_position, r.race_position, r.race_final_position_order, r.race_points,
       r.race_laps_completed, r.race_duration_milliseconds, r.race_fastest_lap, r.race_fastest_lap_rank,
       r.race_fastest_lap_time_milliseconds, r.race_fastest_lap_top_speed, r.is_inconsistent_fastest_lap,
       r.duplicate_race_result_count,
       lr.lap_match_category, lr.lap_data_mismatch_flag, lr.laps_from_lap_times,
       lr.best_lap_time_milliseconds, lr.avg_lap_time_milliseconds, lr.total_lap_time_milliseconds,
       lr.best_lap_position, lr.worst_lap_position, lr.avg_lap_position,
       p.pit_stop_count, p.best_pit_stop_duration_milliseconds, p.worst_pit_stop_duration_milliseconds,
       p.avg_pit_stop_duration_milliseconds, p.total_pit_stop_duration_milliseconds,
       p.first_pit_lap_number, p.last_pit_lap_number,
       q.qualifying_position, q.best_qualifying_time_milliseconds, q.qualifying_sessions_entered,
       q.qualified_for_q2, q.qualified_for_q3,
       {outcome:st.status_description} AS status_outcome,
       r.ingestion_timestamp
FROM stg_results r
LEFT JOIN dim_races ra ON ra.race_id = r.race_id
LEFT JOIN dim_seasons se ON se.season_year = ra.race_year
LEFT JOIN dim_circuits c ON c.circuit_id = ra.circuit_id
LEFT JOIN dim_status st ON st.status_key = r.race_status_surrogate_key
LEFT JOIN lap_reconciliation lr ON lr.race_id = r.race_id AND lr.driver_id = r.driver_id
LEFT JOIN pit_stop_rollup p ON p.race_id = r.race_id AND p.driver_id = r.driver_id
LEFT JOIN q ON q.race_id = r.race_id AND q.driver_id = r.driver_id
