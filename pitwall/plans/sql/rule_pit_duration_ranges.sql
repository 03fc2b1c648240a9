SELECT race_id, driver_id, best_pit_stop_duration_milliseconds, worst_pit_stop_duration_milliseconds
FROM pit_stop_rollup
WHERE coalesce(best_pit_stop_duration_milliseconds <= 0 OR best_pit_stop_duration_milliseconds > 600000, false)
   OR coalesce(worst_pit_stop_duration_milliseconds <= 0 OR worst_pit_stop_duration_milliseconds > 600000, false)
   OR coalesce(avg_pit_stop_duration_milliseconds <= 0 OR avg_pit_stop_duration_milliseconds > 600000, false)
   OR coalesce(total_pit_stop_duration_milliseconds <= 0, false)
