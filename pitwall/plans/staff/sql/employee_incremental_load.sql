WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(last_updated, '%Y-%m-%d')
             WHEN regexp_full_match(last_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN try_strptime(last_updated, '%d/%m/%Y')
        END::DATE AS last_updated
    )
    FROM employee_feed
)
SELECT id, name, department, salary, last_updated FROM employees
UNION
SELECT id, name, department, salary, last_updated
FROM (SELECT *, (SELECT max(last_updated) FROM employees) AS mark FROM feed)
WHERE mark IS NULL OR last_updated > mark
