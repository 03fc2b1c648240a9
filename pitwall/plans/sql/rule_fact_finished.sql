SELECT race_id, driver_id, race_laps_completed, race_final_position_order, race_points FROM fct_race_results
WHERE status_outcome = 'FINISHED'
  AND (race_laps_completed IS NULL OR race_laps_completed <= 0 OR race_final_position_order IS NULL
       OR race_final_position_order <= 0 OR race_points IS NULL OR race_points < 0)
