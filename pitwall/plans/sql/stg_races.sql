SELECT md5(coalesce(CAST(raceId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS race_surrogate_key,
       raceId AS race_id,
       md5(coalesce(CAST(circuitId AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS circuit_surrogate_key,
       circuitId AS circuit_id,
       CASE WHEN abs(year) <= 9999 THEN year END AS race_year,
       CASE WHEN abs(round) <= 999 THEN round END AS race_round,
       trim(name, ' ') AS race_name,
       CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS race_date,
       strftime(try_strptime(time, '%H:%M:%S'), '%H:%M:%S') AS race_time_of_day,
       CAST(try_strptime(fp1_date, '%Y-%m-%d') AS DATE) AS fp1_session_date,
       strftime(try_strptime(fp1_time, '%H:%M:%S'), '%H:%M:%S') AS fp1_session_time,
       CAST(try_strptime(fp2_date, '%Y-%m-%d') AS DATE) AS fp2_session_date,
       strftime(try_strptime(fp2_time, '%H:%M:%S'), '%H:%M:%S') AS fp2_session_time,
       CAST(try_strptime(fp3_date, '%Y-%m-%d') AS DATE) AS fp3_session_date,
       strftime(try_strptime(fp3_time, '%H:%M:%S'), '%H:%M:%S') AS fp3_session_time,
       CAST(try_strptime(quali_date, '%Y-%m-%d') AS DATE) AS quali_session_date,
       strftime(try_strptime(quali_time, '%H:%M:%S'), '%H:%M:%S') AS quali_session_time,
       CAST(try_strptime(sprint_date, '%Y-%m-%d') AS DATE) AS sprint_session_date,
       strftime(try_strptime(sprint_time, '%H:%M:%S'), '%H:%M:%S') AS sprint_session_time,
       ingestion_timestamp
FROM races
