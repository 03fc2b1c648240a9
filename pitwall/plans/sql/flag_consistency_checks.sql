SELECT 'lap_anomaly_flag' AS rule_name, lap_time_surrogate_key AS row_key FROM stg_lap_times
WHERE is_anomalous_lap IS DISTINCT FROM coalesce(lap_time_milliseconds > 600000, false)
UNION ALL
SELECT 'qualifying_anomaly_flags', qualify_surrogate_key FROM stg_qualifying
WHERE is_anomalous_q1 IS DISTINCT FROM coalesce(q1_time_milliseconds > 600000, false)
   OR is_anomalous_q2 IS DISTINCT FROM coalesce(q2_time_milliseconds > 600000, false)
   OR is_anomalous_q3 IS DISTINCT FROM coalesce(q3_time_milliseconds > 600000, false)
UNION ALL
SELECT 'fastest_lap_cleaned', race_result_surrogate_key FROM stg_results
WHERE is_inconsistent_fastest_lap AND race_fastest_lap IS NOT NULL
UNION ALL
SELECT 'fastest_lap_within_laps', race_result_surrogate_key FROM stg_results
WHERE race_fastest_lap > race_laps_completed
UNION ALL
SELECT 'lap_mismatch_flag', race_driver_surrogate_key FROM lap_reconciliation
WHERE lap_data_mismatch_flag IS DISTINCT FROM coalesce(laps_from_lap_times <> laps_from_results, false)
UNION ALL
SELECT 'lap_category_values', race_driver_surrogate_key FROM lap_reconciliation
WHERE lap_match_category NOT IN ('only_results', 'only_lap_times', 'no_data', 'match', 'small_mismatch',
                                 'large_mismatch')
