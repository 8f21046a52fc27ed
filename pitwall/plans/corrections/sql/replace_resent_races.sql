WITH last_sheets AS (
    SELECT *
    FROM result_updates
    WHERE raceid IS NOT NULL
    QUALIFY file_date = max(file_date) OVER (PARTITION BY raceid)
        AND update_id = max(update_id) OVER (PARTITION BY raceid, resultid, file_date)
), final AS (
    SELECT DISTINCT * FROM results ANTI JOIN last_sheets USING (raceid)
    UNION ALL BY NAME
    SELECT * FROM last_sheets
)
SELECT resultid AS result_id, raceid AS race_id, driverid AS driver_id,
       constructorid AS constructor_id, position, points, file_date
FROM final
