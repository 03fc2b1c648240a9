SELECT raceId AS race_id, driverId AS driver_id, lap AS lap_number, CAST(count(*) AS BIGINT) AS row_count
FROM lap_times GROUP BY raceId, driverId, lap HAVING count(*) > 1
