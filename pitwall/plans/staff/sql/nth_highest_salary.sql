SELECT *, dense_rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST)::INT AS rank
FROM (SELECT DISTINCT * FROM employees)
QUALIFY rank = 2
