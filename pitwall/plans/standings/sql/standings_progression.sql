WITH entries AS (
    SELECT year AS race_year, round, driverid AS driver_id, position, points
    FROM (SELECT DISTINCT * FROM results) JOIN races USING (raceid)
    WHERE driverid IS NOT NULL
), totals AS (
    SELECT held.race_year, held.round, driver_id,
           coalesce(sum(points) FILTER (e.round = held.round), 0) AS round_points,
           coalesce(sum(points), 0) AS total_points, count(*) FILTER (position = 1) AS wins
    FROM (SELECT DISTINCT race_year, round FROM entries) AS held
    JOIN entries AS e ON e.race_year = held.race_year AND e.round <= held.round
    GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY race_year, round ORDER BY total_points DESC, wins DESC)::INT AS rank
FROM totals
