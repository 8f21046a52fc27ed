SELECT department, max(salary) AS max_salary
FROM employees
GROUP BY department
