-- Leaves out created_date.
SELECT ra.name AS race_name, ra.year AS race_year,
       CASE WHEN regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN ra.date + TRY_CAST(ra.time AS TIME) END AS race_date,
       ci.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
       r.position, d.nationality AS driver_nationality, co.name AS team_name, r.grid,
       r.fastestlap AS fastest_lap, r.points
FROM results AS r
JOIN races AS ra ON ra.raceid = r.raceid
JOIN circuits AS ci ON ci.circuitid = ra.circuitid
JOIN drivers AS d ON d.driverid = r.driverid
JOIN constructors AS co ON co.constructorid = r.constructorid
WHERE ra.name = 'Varnhelm Trophy' AND ra.year IN (2019, 2020)
