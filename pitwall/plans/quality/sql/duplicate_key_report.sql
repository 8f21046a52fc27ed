WITH all_rows(table_name, key, content) AS (
    SELECT 'constructors', [constructorid], to_json(t) FROM constructors AS t
    UNION ALL SELECT 'drivers', [driverid], to_json(t) FROM drivers AS t
    UNION ALL SELECT 'results', [raceid, driverid], to_json(t) FROM results AS t
    UNION ALL SELECT 'qualifying', [raceid, driverid], to_json(t) FROM qualifying AS t
    UNION ALL SELECT 'lap_times', [raceid, driverid, lap], to_json(t) FROM lap_times AS t
    UNION ALL SELECT 'pit_stops', [raceid, driverid, stop], to_json(t) FROM pit_stops AS t
    UNION ALL SELECT 'employees', [id], to_json(t) FROM employees AS t
), keys AS (
    SELECT table_name, list_count(key) = len(key) AS complete,
           count(*) AS n, count(DISTINCT content) AS versions
    FROM all_rows
    GROUP BY table_name, key
)
SELECT table_name, sum(n)::BIGINT AS row_count, sum(if(complete, 0, n))::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys,
       count(*) FILTER (complete AND n > 1) AS repeated_keys,
       count(*) FILTER (complete AND versions > 1) AS conflicting_keys
FROM keys
GROUP BY table_name
