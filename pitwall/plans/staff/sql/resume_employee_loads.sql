-- A skipped row is never after the mark, so the mark before a delivery is the latest date in
-- everything that came earlier, loaded or not.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(last_updated, '%Y-%m-%d')
             WHEN regexp_full_match(last_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN try_strptime(last_updated, '%d/%m/%Y')
        END::DATE AS last_updated
    )
    FROM employee_feed
), received AS (
    SELECT id, name, department, salary, last_updated, NULL::DATE AS file_date FROM employees
    UNION ALL
    SELECT id, name, department, salary, last_updated, file_date FROM feed
), marks AS (
    SELECT file_date,
           (SELECT max(last_updated) FROM received AS r
            WHERE r.file_date IS NULL OR r.file_date < d.file_date) AS mark
    FROM (SELECT DISTINCT file_date FROM feed) AS d
)
SELECT id, name, department, salary, last_updated,
       first(file_date ORDER BY file_date NULLS FIRST) AS loaded_from
FROM received LEFT JOIN marks USING (file_date)
WHERE mark IS NULL OR last_updated > mark
GROUP BY ALL
