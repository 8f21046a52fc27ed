SELECT CASE grouping(year, nationality) WHEN 0 THEN 'season_nationality' WHEN 1 THEN 'season'
                                        WHEN 2 THEN 'nationality' ELSE 'all' END AS level,
       year AS race_year, nationality, count(*) AS entries, count(DISTINCT driverid) AS drivers,
       count(*) FILTER (position = 1) AS wins, coalesce(sum(points), 0) AS total_points
FROM (SELECT DISTINCT * FROM results)
JOIN races USING (raceid)
JOIN (SELECT DISTINCT * FROM drivers) USING (driverid)
GROUP BY CUBE (year, nationality)
HAVING entries > 0
