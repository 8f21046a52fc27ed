SELECT raceid AS race_id, year AS race_year, circuits.name AS circuit_name,
       (SELECT count(*) FROM results AS f WHERE f.raceid = races.raceid) AS result_rows,
       (SELECT count(*) FROM qualifying AS f WHERE f.raceid = races.raceid) AS qualifying_rows,
       (SELECT count(*) FROM lap_times AS f WHERE f.raceid = races.raceid) AS lap_rows,
       (SELECT count(*) FROM pit_stops AS f WHERE f.raceid = races.raceid) AS pit_stop_rows,
       (date <= DATE '2021-03-28') IS TRUE
           AND NOT EXISTS (FROM results AS f WHERE f.raceid = races.raceid) AS overdue
FROM races LEFT JOIN circuits USING (circuitid)
