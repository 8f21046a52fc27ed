WITH versions AS (
    SELECT DISTINCT * FROM results
    UNION ALL BY NAME
    SELECT * FROM result_updates
)
SELECT update_id, resultid AS result_id, file_date,
       if(row_number() OVER history = 1, 'insert', 'update') AS change_type,
       lag(position) OVER history AS old_position, position AS new_position,
       lag(points) OVER history AS old_points, points AS new_points
FROM versions
WINDOW history AS (PARTITION BY resultid ORDER BY issued_at NULLS FIRST, update_id NULLS FIRST)
QUALIFY update_id IS NOT NULL
    AND (change_type = 'insert'
         OR old_position IS DISTINCT FROM new_position
         OR old_points IS DISTINCT FROM new_points)
