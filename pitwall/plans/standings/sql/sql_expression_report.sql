SELECT resultid AS result_id, raceid AS race_id, driverid AS driver_id,
       grid::BIGINT - position AS places_gained,
       coalesce(['lost', 'held', 'gained'][sign(places_gained) + 2], 'unclassified') AS outcome
FROM results
WHERE grid > 0 AND (points > 0 OR positiontext = 'R' OR positiontext = 'D')
