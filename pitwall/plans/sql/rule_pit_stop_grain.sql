SELECT raceId AS race_id, driverId AS driver_id, stop AS stop_number, CAST(count(*) AS BIGINT) AS row_count
FROM pit_stops GROUP BY raceId, driverId, stop HAVING count(*) > 1
