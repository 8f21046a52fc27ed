WITH versions AS (
    SELECT DISTINCT * FROM results
    UNION ALL BY NAME
    SELECT * FROM result_updates
)
SELECT resultid AS result_id, raceid AS race_id, driverid AS driver_id,
       constructorid AS constructor_id, position, points, update_id, file_date
FROM versions
QUALIFY row_number() OVER (PARTITION BY resultid ORDER BY issued_at DESC, update_id DESC) = 1
