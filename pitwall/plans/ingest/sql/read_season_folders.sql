SELECT year AS race_year, resultid AS result_id, raceid AS race_id, driverid AS driver_id,
       constructorid AS constructor_id, position, points
FROM results JOIN races USING (raceid)
WHERE year BETWEEN 2011 AND 2020
