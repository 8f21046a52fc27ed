WITH cars AS (
    SELECT year, constructorid, statusid, statusid NOT IN (1, 2) AS retired,
           count(*) OVER (PARTITION BY year, constructorid, statusid) AS frequency
    FROM (SELECT DISTINCT * FROM results) JOIN races USING (raceid)
    WHERE year IS NOT NULL AND constructorid IS NOT NULL AND statusid IS NOT NULL
)
SELECT year AS race_year, constructorid AS constructor_id, count(*) AS starts,
       count(*) FILTER (retired) AS retirements, retirements / starts AS retirement_rate,
       first(statusid ORDER BY frequency DESC, statusid) FILTER (retired) AS main_cause
FROM cars
GROUP BY year, constructorid
