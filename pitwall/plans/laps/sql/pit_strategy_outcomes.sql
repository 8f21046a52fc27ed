WITH finishers AS (
    SELECT circuitid, grid, position,
           (SELECT count(DISTINCT lap) FROM pit_stops AS s
            WHERE s.raceid = r.raceid AND s.driverid = r.driverid)::INT AS stops
    FROM (SELECT DISTINCT * FROM results) AS r JOIN races USING (raceid)
    WHERE grid > 0 AND position IS NOT NULL AND driverid IS NOT NULL AND circuitid IS NOT NULL
      AND raceid IN (SELECT raceid FROM pit_stops)
)
SELECT circuitid AS circuit_id, stops, count(*) AS finishers,
       count(*) FILTER (position = 1) AS wins, avg(grid::BIGINT - position) AS mean_places_gained
FROM finishers
GROUP BY ALL
