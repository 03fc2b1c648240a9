SELECT raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS row_count
FROM results GROUP BY raceId, driverId HAVING count(*) > 1
