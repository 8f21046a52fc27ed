SELECT circuitid AS circuit_id, circuits.name AS circuit_name, count(*) AS starts,
       count(*) FILTER (grid = 1) AS pole_starts,
       count(*) FILTER (grid = 1 AND position = 1) AS pole_wins,
       pole_wins / nullif(pole_starts, 0) AS pole_win_rate,
       count(position) / count(*) AS finish_rate,
       avg(abs(grid::BIGINT - position)) AS mean_places_moved,
       nullif(corr(grid, position), 'NaN'::DOUBLE) AS grid_correlation
FROM (SELECT DISTINCT * FROM results) JOIN races USING (raceid) JOIN circuits USING (circuitid)
WHERE grid > 0
GROUP BY circuitid, circuits.name
