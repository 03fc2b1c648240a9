SELECT race_id, driver_id, first_pit_lap_number, last_pit_lap_number FROM pit_stop_rollup
WHERE coalesce(first_pit_lap_number > last_pit_lap_number, false) OR coalesce(first_pit_lap_number <= 0, false)
   OR coalesce(last_pit_lap_number <= 0, false)
