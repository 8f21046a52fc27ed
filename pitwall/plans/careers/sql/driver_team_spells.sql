WITH starts AS (
    SELECT driverid AS driver_id, raceid AS race_id, date, min(constructorid) AS team,
           row_number() OVER (PARTITION BY driverid ORDER BY date, raceid) AS start_no
    FROM (SELECT DISTINCT * FROM results) JOIN races USING (raceid)
    WHERE driverid IS NOT NULL AND date IS NOT NULL AND constructorid IS NOT NULL
    GROUP BY driverid, raceid, date
), islands AS (
    SELECT *,
           start_no - row_number() OVER (PARTITION BY driver_id, team ORDER BY start_no) AS island
    FROM starts
)
SELECT driver_id, (row_number() OVER career)::INT AS spell_no, team AS constructor_id,
       lag(team) OVER career AS previous_constructor_id,
       min(date) AS first_date, max(date) AS last_date, count(*) AS starts
FROM islands
GROUP BY driver_id, team, island
WINDOW career AS (PARTITION BY driver_id ORDER BY min(start_no))
