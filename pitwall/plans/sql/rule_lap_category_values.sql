SELECT * FROM lap_reconciliation
WHERE lap_match_category NOT IN ('only_results', 'only_lap_times', 'no_data', 'match', 'small_mismatch',
                                 'large_mismatch')
