WITH daily AS (
    SELECT circuitid AS circuit_id, date AS record_date, raceid AS race_id, driverid AS driver_id,
           milliseconds
    FROM lap_times JOIN races USING (raceid)
    WHERE milliseconds > 0 AND driverid IS NOT NULL AND date IS NOT NULL AND circuitid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY circuitid, date ORDER BY milliseconds, raceid, driverid
    ) = 1
)
SELECT *, lag(milliseconds) OVER history - milliseconds AS improvement_ms,
       lead(record_date) OVER history AS beaten_on
FROM daily AS d
WHERE NOT EXISTS (
    FROM daily AS e
    WHERE e.circuit_id = d.circuit_id
      AND e.record_date < d.record_date
      AND e.milliseconds <= d.milliseconds
)
WINDOW history AS (PARTITION BY circuit_id ORDER BY record_date)
