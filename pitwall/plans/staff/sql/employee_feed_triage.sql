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
SELECT feed_id, id, last_updated AS feed_date, mark,
       CASE WHEN mark IS NULL OR last_updated > mark THEN 'new'
            WHEN last_updated = mark THEN 'at_mark'
            WHEN last_updated < mark THEN 'late'
            ELSE 'undated' END AS status,
       EXISTS (
           SELECT 1 FROM employees AS e
           WHERE e.id IS NOT DISTINCT FROM f.id
             AND e.name IS NOT DISTINCT FROM f.name
             AND e.department IS NOT DISTINCT FROM f.department
             AND e.salary IS NOT DISTINCT FROM f.salary
             AND e.last_updated IS NOT DISTINCT FROM f.last_updated
       ) AS already_loaded
FROM (SELECT *, (SELECT max(last_updated) FROM employees) AS mark FROM feed) AS f
