WITH entries AS (
    SELECT raceid, constructorid, driverid, min(positionorder) AS place
    FROM results
    WHERE positionorder IS NOT NULL
    GROUP BY ALL
)
SELECT constructorid AS constructor_id, a.driverid AS driver_a, b.driverid AS driver_b,
       count(*) AS duels, count(*) FILTER (a.place < b.place) AS a_ahead,
       count(*) FILTER (a.place > b.place) AS b_ahead, count(*) FILTER (a.place = b.place) AS draws
FROM entries AS a JOIN entries AS b USING (raceid, constructorid)
WHERE a.driverid < b.driverid
GROUP BY ALL
