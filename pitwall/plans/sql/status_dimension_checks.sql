SELECT 'status_integrity' AS rule_name, d.status_id FROM dim_status d
WHERE NOT EXISTS (SELECT 1 FROM stg_status s WHERE s.status_id IS NOT DISTINCT FROM d.status_id
                  AND s.status_description IS NOT DISTINCT FROM d.status_description)
UNION ALL
SELECT 'status_positive_id', status_id FROM dim_status WHERE status_id <= 0
UNION ALL
SELECT 'status_key_alignment', status_id FROM dim_status GROUP BY status_id HAVING count(DISTINCT status_key) > 1
