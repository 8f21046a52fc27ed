WITH timed AS (
    SELECT raceid AS race_id, driverid AS driver_id, lap, min(milliseconds) AS milliseconds
    FROM lap_times
    WHERE milliseconds > 0 AND raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL
    GROUP BY ALL
), elapsed AS (
    SELECT race_id, driver_id, lap, (sum(milliseconds) OVER so_far)::BIGINT AS elapsed_ms
    FROM timed
    WHERE lap >= 1
    WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap)
    QUALIFY count(*) OVER so_far = lap
)
SELECT *, elapsed_ms - first(elapsed_ms) OVER field AS gap_ms,
       elapsed_ms - lag(elapsed_ms) OVER field AS interval_ms
FROM elapsed
WINDOW field AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id)
