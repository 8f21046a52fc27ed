WITH timed AS (
    SELECT raceid AS race_id, driverid AS driver_id, lap, min(milliseconds) AS milliseconds
    FROM lap_times
    WHERE milliseconds > 0 AND raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT t.*, 1 + count(DISTINCT s.lap) FILTER (s.lap < t.lap) AS stint
    FROM timed AS t
    LEFT JOIN pit_stops AS s ON s.raceid = t.race_id AND s.driverid = t.driver_id
    WHERE t.lap <> 1 AND t.race_id IN (SELECT raceid FROM pit_stops)
    GROUP BY ALL
    HAVING count(*) FILTER (s.lap = t.lap) = 0
)
SELECT race_id, driver_id, stint::INT AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms,
       if(count(*) > 1, regr_slope(milliseconds, lap), NULL) AS slope_ms
FROM numbered
GROUP BY race_id, driver_id, stint
