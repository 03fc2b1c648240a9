SELECT qualify_id, race_id, driver_id FROM stg_qualifying
WHERE (q2_time_milliseconds IS NOT NULL OR q3_time_milliseconds IS NOT NULL) AND q1_time_milliseconds IS NULL
