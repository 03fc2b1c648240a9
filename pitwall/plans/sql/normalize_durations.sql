SELECT 'results' AS source_table, 'fastestLapTime' AS source_column, resultId AS source_id,
       fastestLapTime AS duration_text, {duration:fastestLapTime} AS milliseconds
FROM results WHERE fastestLapTime IS NOT NULL
UNION ALL
SELECT 'sprint_results', 'fastestLapTime', resultId, fastestLapTime, {duration:fastestLapTime}
FROM sprint_results WHERE fastestLapTime IS NOT NULL
UNION ALL
SELECT 'qualifying', 'q1', qualifyId, q1, {duration:q1} FROM qualifying WHERE q1 IS NOT NULL
UNION ALL
SELECT 'qualifying', 'q2', qualifyId, q2, {duration:q2} FROM qualifying WHERE q2 IS NOT NULL
UNION ALL
SELECT 'qualifying', 'q3', qualifyId, q3, {duration:q3} FROM qualifying WHERE q3 IS NOT NULL
