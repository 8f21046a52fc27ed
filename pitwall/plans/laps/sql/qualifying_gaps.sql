WITH entries AS (
    SELECT qualifyid, raceid, driverid,
           [CASE WHEN regexp_full_match(q, '[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}')
                 THEN q[:-8]::INT * 60000 + q[-6:-5]::INT * 1000 + q[-3:]::INT END
            FOR q IN [q1, q2, q3]] AS times
    FROM (SELECT DISTINCT * FROM qualifying)
), bests AS (
    SELECT *, list_min(times) AS best_ms,
           if(raceid IS NULL, NULL, min(list_min(times)) OVER (PARTITION BY raceid)) AS pole_ms
    FROM entries
)
SELECT qualifyid AS qualify_id, raceid AS race_id, driverid AS driver_id, best_ms,
       if(best_ms IS NULL, NULL, list_position(times, best_ms)) AS best_session,
       best_ms - pole_ms AS gap_ms, 100 * gap_ms::DOUBLE / nullif(pole_ms, 0) AS gap_percent
FROM bests
