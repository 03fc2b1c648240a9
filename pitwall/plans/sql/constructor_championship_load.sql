WITH race AS (
  SELECT race_id, constructor_id, constructor_points, status_code, ingestion_timestamp FROM stg_constructor_results
  WHERE ingestion_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_id, constructor_id ORDER BY ingestion_timestamp DESC, constructor_result_id DESC) = 1),
season AS (
  SELECT race_id, constructor_id, constructor_points, constructor_position, constructor_position_text, constructor_wins, ingestion_timestamp
  FROM stg_constructor_standings WHERE ingestion_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_id, constructor_id ORDER BY ingestion_timestamp DESC, constructor_standing_id DESC) = 1),
pairs AS (SELECT race_id, constructor_id FROM race UNION SELECT race_id, constructor_id FROM season)
SELECT md5(coalesce(CAST(p.race_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS race_key,
       md5(coalesce(CAST(p.constructor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS constructor_key,
       p.race_id, p.constructor_id, r.constructor_points AS race_points, r.status_code,
       s.constructor_points AS season_points, s.constructor_position AS season_position,
       s.constructor_position_text AS season_position_text, s.constructor_wins AS season_wins,
       greatest(r.ingestion_timestamp, s.ingestion_timestamp) AS ingestion_timestamp
FROM pairs p
LEFT JOIN race r ON p.race_id IS NOT DISTINCT FROM r.race_id AND p.constructor_id IS NOT DISTINCT FROM r.constructor_id
LEFT JOIN season s ON p.race_id IS NOT DISTINCT FROM s.race_id AND p.constructor_id IS NOT DISTINCT FROM s.constructor_id
