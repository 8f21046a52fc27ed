WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(last_updated, '%Y-%m-%d')
             WHEN regexp_full_match(last_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN try_strptime(last_updated, '%d/%m/%Y')
        END::DATE AS last_updated
    )
    FROM employee_feed
), staff AS (
    SELECT id, name, department, salary, last_updated FROM employees
    UNION
    SELECT id, name, department, salary, last_updated
    FROM (SELECT *, (SELECT max(last_updated) FROM employees) AS mark FROM feed)
    WHERE mark IS NULL OR last_updated > mark
)
SELECT 'export' AS report, id, nullif(name, '') AS name, nullif(department, '') AS department,
       salary, last_updated, NULL::BIGINT AS employee_count
FROM staff
UNION ALL
SELECT 'nth_salary', *, NULL FROM staff
QUALIFY dense_rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) = 2
UNION ALL
SELECT 'max_salary', NULL, NULL, department, max(salary), NULL, NULL FROM staff GROUP BY department
UNION ALL
SELECT 'headcount', NULL, NULL, department, NULL, NULL, count(*) FROM staff GROUP BY department
