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
), daily AS (
    SELECT *
    FROM versions
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, last_updated ORDER BY feed_id DESC, salary DESC, department DESC, name DESC
    ) = 1
), changes AS (
    SELECT *
    FROM daily
    WINDOW timeline AS (PARTITION BY id ORDER BY last_updated)
    QUALIFY row_number() OVER timeline = 1
         OR department IS DISTINCT FROM lag(department) OVER timeline
         OR salary IS DISTINCT FROM lag(salary) OVER timeline
), periods AS (
    SELECT department, salary, last_updated AS valid_from,
           lead(last_updated) OVER (PARTITION BY id ORDER BY last_updated) AS valid_to
    FROM changes
), months AS (
    SELECT department, last_day(valid_from) AS month_end FROM periods
    UNION
    SELECT department, last_day(valid_to) FROM periods WHERE valid_to IS NOT NULL
)
SELECT months.department, month_end, count(valid_from) AS headcount,
       coalesce(sum(salary), 0)::BIGINT AS payroll
FROM months
LEFT JOIN periods
  ON periods.department IS NOT DISTINCT FROM months.department
 AND valid_from <= month_end AND month_end < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
