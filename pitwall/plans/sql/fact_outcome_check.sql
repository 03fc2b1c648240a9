SELECT f.race_id, f.driver_id, f.status_outcome AS stored_outcome,
       {outcome:s.status_description} AS expected_outcome
FROM fct_race_results f LEFT JOIN dim_status s ON s.status_key = f.status_key
WHERE f.status_outcome IS DISTINCT FROM {outcome:s.status_description}
