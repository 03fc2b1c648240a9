SELECT race_id, driver_id, laps_from_lap_times, laps_from_results FROM lap_reconciliation
WHERE lap_match_category = 'large_mismatch'
