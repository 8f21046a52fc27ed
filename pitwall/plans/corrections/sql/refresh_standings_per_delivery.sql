WITH versions AS (
    SELECT DISTINCT * FROM results
    UNION ALL BY NAME
    SELECT * FROM result_updates
), states AS (
    SELECT 'now' AS state, raceid, driverid, position, points
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY resultid ORDER BY issued_at DESC, update_id DESC) = 1
    UNION ALL
    SELECT 'before', raceid, driverid, position, points FROM versions WHERE update_id IS NULL
), ranked AS (
    SELECT state, year AS race_year, driverid AS driver_id,
           coalesce(sum(points), 0) AS total_points, count(*) FILTER (position = 1) AS wins,
           rank() OVER (PARTITION BY state, year ORDER BY total_points DESC, wins DESC)::INT AS rank
    FROM states JOIN races USING (raceid)
    WHERE year IS NOT NULL AND driverid IS NOT NULL
    GROUP BY state, year, driverid
)
SELECT race_year, driver_id, n.total_points, n.wins, n.rank,
       b.total_points AS previous_points, b.rank AS previous_rank
FROM (FROM ranked WHERE state = 'now') AS n
LEFT JOIN (FROM ranked WHERE state = 'before') AS b USING (race_year, driver_id)
