WITH published AS (
    SELECT resultid, count(*) AS times
    FROM results
    JOIN races USING (raceid)
    JOIN circuits USING (circuitid)
    JOIN drivers USING (driverid)
    JOIN constructors USING (constructorid)
    GROUP BY resultid
)
SELECT races.year AS race_year,
       CASE WHEN races.raceid IS NULL THEN 'unknown_race'
            WHEN (races.circuitid IN (SELECT circuitid FROM circuits)) IS NOT TRUE THEN 'unknown_circuit'
            WHEN (r.driverid IN (SELECT driverid FROM drivers)) IS NOT TRUE THEN 'unknown_driver'
            WHEN times IS NULL THEN 'unknown_constructor'
            WHEN times > 1 THEN 'multiplied'
            ELSE 'counted_once' END AS fate,
       count(*) AS results, coalesce(sum(points), 0) AS points,
       coalesce(sum(times), 0)::BIGINT AS published_rows,
       coalesce(sum(points::DOUBLE * times), 0) AS published_points
FROM (SELECT DISTINCT * FROM results) AS r
LEFT JOIN races ON races.raceid = r.raceid
LEFT JOIN published USING (resultid)
GROUP BY 1, 2
