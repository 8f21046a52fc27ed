WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(last_updated, '%Y-%m-%d')
             WHEN regexp_full_match(last_updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN try_strptime(last_updated, '%d/%m/%Y')
        END::DATE AS last_updated
    )
    FROM employee_feed
), versions AS (
    SELECT id, name, department, salary, last_updated, NULL::BIGINT AS feed_id FROM employees
    UNION ALL
    SELECT id, name, department, salary, last_updated, feed_id FROM feed
)
SELECT *
FROM versions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_updated DESC, feed_id DESC, salary DESC, department DESC, name DESC
) = 1
