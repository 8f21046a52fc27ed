WITH places AS (
    SELECT raceid AS race_id, driverid AS driver_id, lap, min(position) AS position
    FROM lap_times
    WHERE raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL AND position IS NOT NULL
    GROUP BY ALL
)
SELECT p.race_id, p.driver_id, count(*) AS laps, count(*) FILTER (p.position = 1) AS laps_led,
       min(p.position) AS best_position,
       sum(if(b.position > p.position, b.position - p.position, 0))::BIGINT AS places_gained,
       sum(if(b.position < p.position, p.position - b.position, 0))::BIGINT AS places_lost
FROM places AS p
LEFT JOIN places AS b ON b.race_id = p.race_id AND b.driver_id = p.driver_id AND b.lap = p.lap - 1
GROUP BY ALL
