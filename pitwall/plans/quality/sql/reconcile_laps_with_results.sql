WITH timed AS (
    SELECT raceid AS race_id, driverid AS driver_id, lap, min(milliseconds) AS milliseconds
    FROM lap_times
    WHERE milliseconds > 0 AND raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL
    GROUP BY ALL
), sums AS (
    SELECT race_id, driver_id, count(*) AS n, sum(milliseconds) AS total FROM timed GROUP BY ALL
), official AS (
    SELECT raceid AS race_id, driverid AS driver_id, resultid, laps, milliseconds
    FROM results
    WHERE driverid IS NOT NULL AND raceid IN (SELECT race_id FROM timed)
    QUALIFY row_number() OVER (PARTITION BY raceid, driverid ORDER BY resultid) = 1
)
SELECT race_id, driver_id, coalesce(n, 0) AS timed_laps, coalesce(total, 0)::BIGINT AS timed_ms,
       laps AS official_laps, milliseconds AS official_ms,
       CASE WHEN resultid IS NULL THEN 'no_result'
            WHEN official_laps <> timed_laps THEN 'lap_count'
            WHEN official_ms <> timed_ms THEN 'total_time'
            ELSE 'ok' END AS status
FROM sums FULL JOIN official USING (race_id, driver_id)
