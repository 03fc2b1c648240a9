WITH laps AS (SELECT race_id, driver_id, lap_number, lap_time_milliseconds AS t FROM stg_lap_times WHERE lap_number >= 1),
timed AS (
    SELECT a.race_id, a.driver_id, a.lap_number,
           CASE WHEN count(b.t) = a.lap_number THEN CAST(sum(b.t) AS BIGINT) END AS e
    FROM laps a JOIN laps b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap_number <= a.lap_number
    GROUP BY a.race_id, a.driver_id, a.lap_number
),
placed AS (
    SELECT x.race_id, x.driver_id, x.lap_number, x.e,
           CASE WHEN x.e IS NOT NULL THEN 1 + count(CASE WHEN y.e < x.e THEN 1 END) END AS place,
           x.e - min(y.e) AS to_leader, x.e - max(CASE WHEN y.e < x.e THEN y.e END) AS to_next
    FROM timed x JOIN timed y ON x.race_id = y.race_id AND x.lap_number = y.lap_number
    GROUP BY x.race_id, x.driver_id, x.lap_number, x.e
)
SELECT p.race_id, p.driver_id, p.lap_number, p.e AS elapsed_milliseconds, p.place AS running_position,
       p.to_leader AS gap_to_leader_milliseconds, p.to_next AS gap_to_next_milliseconds, q.place - p.place AS places_gained
FROM placed p LEFT JOIN placed q ON q.race_id = p.race_id AND q.driver_id = p.driver_id AND q.lap_number = p.lap_number - 1
