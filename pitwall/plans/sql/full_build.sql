SELECT model_name, CAST(row_count AS BIGINT) AS row_count, {as_of} AS loaded_at FROM (
    SELECT 'stg_driver_standings' AS model_name, count(*) AS row_count FROM stg_driver_standings
    UNION ALL SELECT 'stg_lap_times', count(*) FROM stg_lap_times
    UNION ALL SELECT 'stg_pit_stops', count(*) FROM stg_pit_stops
    UNION ALL SELECT 'stg_qualifying', count(*) FROM stg_qualifying
    UNION ALL SELECT 'stg_results', count(*) FROM stg_results
    UNION ALL SELECT 'stg_sprint_results', count(*) FROM stg_sprint_results
    UNION ALL SELECT 'lap_reconciliation', count(*) FROM lap_reconciliation
    UNION ALL SELECT 'pit_stop_rollup', count(*) FROM pit_stop_rollup
    UNION ALL SELECT 'qualifying_best', count(*) FROM qualifying_best
    UNION ALL SELECT 'fct_race_results', count(*) FROM fct_race_results
    UNION ALL SELECT 'dim_races', count(*) FROM dim_races
    UNION ALL SELECT 'mart_circuit_performance', count(*) FROM mart_circuit_performance
    UNION ALL SELECT 'mart_driver_racecraft', count(*) FROM mart_driver_racecraft
)
