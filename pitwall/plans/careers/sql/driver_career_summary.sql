SELECT driverid AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       count(resultid) AS starts, count(*) FILTER (position = 1) AS wins,
       count(*) FILTER (position BETWEEN 1 AND 3) AS podiums, count(*) FILTER (grid = 1) AS poles,
       count(resultid) - count(position) AS unclassified, coalesce(sum(points), 0) AS total_points,
       count(DISTINCT constructorid) AS teams, min(year) AS first_season, max(year) AS last_season
FROM (SELECT DISTINCT * FROM drivers) AS d
LEFT JOIN (SELECT DISTINCT * FROM results) USING (driverid)
LEFT JOIN races USING (raceid)
GROUP BY ALL
