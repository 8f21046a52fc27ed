WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR FROM results
), cells AS (
    SELECT column_name, value,
           CASE WHEN column_name IN ('positiontext', 'time', 'fastestlaptime') THEN length(value)
                WHEN column_name IN ('points', 'fastestlapspeed') THEN value::FLOAT::DOUBLE
                ELSE value::DOUBLE END AS size
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value IN ('', '\N')) AS placeholder_count,
       count(DISTINCT value) AS distinct_count, min(size) AS min_value, max(size) AS max_value
FROM cells
GROUP BY column_name
