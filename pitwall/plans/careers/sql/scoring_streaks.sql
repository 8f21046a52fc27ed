WITH starts AS (
    SELECT driverid AS driver_id, raceid AS race_id, date, bool_or(points > 0) AS scored,
           row_number() OVER (PARTITION BY driverid ORDER BY date, raceid) AS start_no
    FROM (SELECT DISTINCT * FROM results) JOIN races USING (raceid)
    WHERE driverid IS NOT NULL AND date IS NOT NULL
    GROUP BY driverid, raceid, date
), islands AS (
    SELECT *, max(start_no) OVER (PARTITION BY driver_id) AS last_start,
           start_no - row_number() OVER (PARTITION BY driver_id, scored ORDER BY start_no) AS island
    FROM starts
), runs AS (
    SELECT driver_id, island, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
           bool_or(start_no = last_start) AS ongoing
    FROM islands
    WHERE scored
    GROUP BY ALL
)
SELECT driver_id, count(*) AS streaks, max(n) AS longest,
       first(first_date ORDER BY n DESC, island) AS first_date,
       first(last_date ORDER BY n DESC, island) AS last_date,
       coalesce(max(n) FILTER (ongoing), 0) AS current_streak
FROM runs
GROUP BY driver_id
