WITH starts AS (
    SELECT driverid AS driver_id, raceid AS race_id, date, coalesce(sum(points), 0) AS points,
           row_number() OVER (PARTITION BY driverid ORDER BY date, raceid) AS start_no
    FROM (SELECT DISTINCT * FROM results) JOIN races USING (raceid)
    WHERE driverid IS NOT NULL AND date IS NOT NULL
    GROUP BY driverid, raceid, date
)
SELECT driver_id, race_id, start_no::INT AS start_no, points,
       avg(points) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form,
       sum(points) OVER career - points AS points_before,
       (date - lag(date) OVER career)::INT AS days_since_last
FROM starts
WINDOW career AS (PARTITION BY driver_id ORDER BY start_no)
