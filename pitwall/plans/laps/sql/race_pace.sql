WITH timed AS (
    SELECT raceid AS race_id, driverid AS driver_id, lap, min(milliseconds) AS milliseconds
    FROM lap_times
    WHERE milliseconds > 0 AND raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(milliseconds::DOUBLE) OVER (PARTITION BY race_id, driver_id) AS median_ms,
           median(milliseconds::DOUBLE) OVER (PARTITION BY race_id) AS race_median_ms
    FROM timed
)
SELECT race_id, driver_id, count(*) AS laps, median_ms,
       median(abs(milliseconds - median_ms)) AS spread_ms,
       race_median_ms, median_ms / race_median_ms AS pace_ratio
FROM centred
GROUP BY ALL
