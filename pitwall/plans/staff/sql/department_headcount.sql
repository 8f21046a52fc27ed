SELECT department, count(*) AS employee_count
FROM (SELECT DISTINCT * FROM employees)
GROUP BY department
