SELECT race_id, driver_id, lap_match_category, laps_from_lap_times, laps_from_results FROM lap_reconciliation
WHERE lap_match_category IN ('small_mismatch', 'large_mismatch') OR lap_data_mismatch_flag
