SELECT driverid AS driver_id, sum(points) AS total_points, count(*) FILTER (position = 1) AS wins,
       rank() OVER (ORDER BY total_points DESC, wins DESC) AS rank
FROM (SELECT DISTINCT * FROM results)
WHERE driverid IS NOT NULL
GROUP BY driverid
