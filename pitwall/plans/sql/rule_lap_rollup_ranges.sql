SELECT race_id, driver_id, laps_from_lap_times, laps_from_results FROM lap_reconciliation
WHERE coalesce(laps_from_lap_times NOT BETWEEN 0 AND 200, false)
   OR coalesce(laps_from_results NOT BETWEEN 0 AND 200, false)
   OR coalesce(laps_from_lap_times >= 3 AND laps_from_results >= 3
               AND (coalesce(best_lap_time_milliseconds <= 0, false) OR coalesce(avg_lap_time_milliseconds <= 0, false)
                    OR coalesce(total_lap_time_milliseconds <= 0, false)), false)
