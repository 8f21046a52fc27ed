WITH places AS (
    SELECT raceid AS race_id, driverid AS driver_id, lap, min(position) AS position
    FROM lap_times
    WHERE raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL AND position IS NOT NULL
    GROUP BY ALL
), stops AS (
    SELECT DISTINCT raceid AS race_id, driverid AS driver_id, lap FROM pit_stops
), rivals AS (
    SELECT s.*, min(ahead.driver_id) AS rival_id
    FROM stops AS s
    JOIN places AS own
      ON own.race_id = s.race_id AND own.driver_id = s.driver_id AND own.lap = s.lap - 1
    JOIN places AS ahead
      ON ahead.race_id = s.race_id AND ahead.lap = own.lap AND ahead.position = own.position - 1
    GROUP BY ALL
    HAVING count(*) = 1
), attempts AS (
    SELECT r.*, min(s.lap) AS rival_lap
    FROM rivals AS r
    JOIN stops AS s ON s.race_id = r.race_id AND s.driver_id = r.rival_id AND s.lap >= r.lap
    GROUP BY ALL
)
SELECT a.*, CASE WHEN own.position IS NULL OR rival.position IS NULL THEN 'unknown'
                 WHEN own.position < rival.position THEN 'passed'
                 ELSE 'behind' END AS outcome
FROM attempts AS a
LEFT JOIN places AS own
  ON own.race_id = a.race_id AND own.driver_id = a.driver_id AND own.lap = a.rival_lap + 1
LEFT JOIN places AS rival
  ON rival.race_id = a.race_id AND rival.driver_id = a.rival_id AND rival.lap = a.rival_lap + 1
WHERE a.rival_lap BETWEEN a.lap + 1 AND a.lap + 5
