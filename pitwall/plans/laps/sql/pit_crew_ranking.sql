WITH stops AS (
    SELECT raceid, driverid, stop, year AS race_year,
           min(s.milliseconds) AS ms, min(constructorid) AS constructor_id
    FROM pit_stops AS s JOIN results USING (raceid, driverid) JOIN races USING (raceid)
    WHERE s.milliseconds > 0 AND stop IS NOT NULL AND constructorid IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT race_year, constructor_id, count(*) AS stops, min(ms) AS best_ms,
       median(ms::DOUBLE) AS median_ms,
       rank() OVER (PARTITION BY race_year ORDER BY median_ms)::INT AS rank
FROM stops
GROUP BY race_year, constructor_id
