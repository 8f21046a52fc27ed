WITH used(table_name, column_name, id) AS (
    SELECT 'races', 'circuitid', circuitid FROM races
    UNION ALL SELECT 'results', 'raceid', raceid FROM results
    UNION ALL SELECT 'results', 'driverid', driverid FROM results
    UNION ALL SELECT 'results', 'constructorid', constructorid FROM results
    UNION ALL SELECT 'qualifying', 'raceid', raceid FROM qualifying
    UNION ALL SELECT 'qualifying', 'driverid', driverid FROM qualifying
    UNION ALL SELECT 'qualifying', 'constructorid', constructorid FROM qualifying
    UNION ALL SELECT 'lap_times', 'raceid', raceid FROM lap_times
    UNION ALL SELECT 'lap_times', 'driverid', driverid FROM lap_times
    UNION ALL SELECT 'pit_stops', 'raceid', raceid FROM pit_stops
    UNION ALL SELECT 'pit_stops', 'driverid', driverid FROM pit_stops
), known(column_name, id) AS (
    SELECT 'circuitid', circuitid FROM circuits
    UNION SELECT 'raceid', raceid FROM races
    UNION SELECT 'driverid', driverid FROM drivers
    UNION SELECT 'constructorid', constructorid FROM constructors
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(used.id) AS null_rows,
       count(used.id) - count(known.id) AS orphan_rows,
       count(DISTINCT used.id) - count(DISTINCT known.id) AS orphan_ids
FROM used LEFT JOIN known USING (column_name, id)
GROUP BY ALL
