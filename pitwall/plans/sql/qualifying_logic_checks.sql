SELECT 'best_session' AS rule_name, qualify_id FROM qualifying_best
WHERE (best_qualifying_session = 'Q1' AND (q1_time_milliseconds IS NULL
                                           OR q1_time_milliseconds IS DISTINCT FROM best_qualifying_time_milliseconds))
   OR (best_qualifying_session = 'Q2' AND (q2_time_milliseconds IS NULL
                                           OR q2_time_milliseconds IS DISTINCT FROM best_qualifying_time_milliseconds))
   OR (best_qualifying_session = 'Q3' AND (q3_time_milliseconds IS NULL
                                           OR q3_time_milliseconds IS DISTINCT FROM best_qualifying_time_milliseconds))
   OR (best_qualifying_session = 'NONE' AND (coalesce(q1_time_milliseconds <> 0, false)
                                             OR coalesce(q2_time_milliseconds <> 0, false)
                                             OR coalesce(q3_time_milliseconds <> 0, false)))
   OR (best_qualifying_session <> 'NONE' AND best_qualifying_time_milliseconds IS NULL)
UNION ALL
SELECT 'qualified_flags', qualify_id FROM qualifying_best
WHERE qualified_for_q2 IS DISTINCT FROM (q2_time_milliseconds IS NOT NULL)
   OR qualified_for_q3 IS DISTINCT FROM (q3_time_milliseconds IS NOT NULL)
   OR (q3_time_milliseconds IS NOT NULL AND q2_time_milliseconds IS NULL)
UNION ALL
SELECT 'sessions_entered', qualify_id FROM qualifying_best
WHERE qualifying_sessions_entered IS DISTINCT FROM ((q1_time_milliseconds IS NOT NULL)::INT
       + (q2_time_milliseconds IS NOT NULL)::INT + (q3_time_milliseconds IS NOT NULL)::INT)
   OR coalesce(qualifying_sessions_entered NOT BETWEEN 0 AND 3, false)
UNION ALL
SELECT 'best_session_values', qualify_id FROM qualifying_best
WHERE best_qualifying_session IS NULL OR best_qualifying_session NOT IN ('Q1', 'Q2', 'Q3', 'NONE')
