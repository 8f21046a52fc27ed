SELECT ra.year AS race_year, co.name AS team_name,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       r.position, r.points, 11 - r.position AS calculated_points
FROM results AS r
JOIN races AS ra ON ra.raceid = r.raceid
JOIN drivers AS d ON d.driverid = r.driverid
JOIN constructors AS co ON co.constructorid = r.constructorid
WHERE r.position <= 10
