SELECT raceid AS race_id, driverid AS driver_id, lap, position, time, milliseconds,
       (sum(n) OVER same_lap)::BIGINT AS copies, count(*) OVER same_lap AS versions
FROM (SELECT *, count(*) AS n FROM lap_times GROUP BY ALL)
WHERE raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL
WINDOW same_lap AS (PARTITION BY raceid, driverid, lap)
QUALIFY row_number() OVER (
    same_lap ORDER BY (milliseconds > 0) IS NOT TRUE, milliseconds, position, time
) = 1
