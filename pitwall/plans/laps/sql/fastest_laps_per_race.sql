WITH timed AS (
    SELECT raceid AS race_id, driverid AS driver_id, lap, min(milliseconds) AS milliseconds
    FROM lap_times
    WHERE milliseconds > 0 AND raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY race_id ORDER BY milliseconds)::INT AS rank
FROM timed
QUALIFY rank <= 3
