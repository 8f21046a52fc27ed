WITH scored AS (
    SELECT ra.year AS race_year, co.name AS team_name,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           r.position, r.points, 11 - r.position AS calculated_points
    FROM results AS r
    JOIN races AS ra ON ra.raceid = r.raceid
    JOIN drivers AS d ON d.driverid = r.driverid
    JOIN constructors AS co ON co.constructorid = r.constructorid
    WHERE r.position <= 10
)
SELECT era_end, driver_name, count(*) AS total_races,
       sum(calculated_points)::BIGINT AS total_points, avg(calculated_points) AS avg_points,
       rank() OVER (PARTITION BY era_end ORDER BY total_points / total_races DESC)::INT AS rank
FROM scored
JOIN (SELECT DISTINCT year AS era_end FROM races) ON race_year BETWEEN era_end - 9 AND era_end
GROUP BY era_end, driver_name
HAVING total_races >= 50
QUALIFY rank <= 10
