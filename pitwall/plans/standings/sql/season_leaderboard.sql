WITH wide AS (
    SELECT ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name,
           d.nationality AS driver_nationality, co.name AS team_name, r.position, r.points
    FROM results AS r
    JOIN races AS ra ON ra.raceid = r.raceid
    JOIN circuits AS ci ON ci.circuitid = ra.circuitid
    JOIN drivers AS d ON d.driverid = r.driverid
    JOIN constructors AS co ON co.constructorid = r.constructorid
)
SELECT driver_name, race_year, sum(points) AS total_points,
       rank() OVER (PARTITION BY race_year ORDER BY total_points DESC)::INT AS rank
FROM wide
GROUP BY driver_name, race_year
