WITH split AS (
    SELECT file_id, file_date, dataset, regexp_split_to_array(content, '\r?\n') AS parts
    FROM raw_files
    WHERE dataset IN ('constructors', 'drivers', 'results')
), lines AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM split
), objects AS (
    SELECT *, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line::JSON END AS record
    FROM lines
    WHERE line <> ''
), known AS (
    SELECT 'constructors.' || column_name AS name FROM (DESCRIBE constructors)
    UNION ALL SELECT 'drivers.' || column_name FROM (DESCRIBE drivers)
    UNION ALL SELECT 'results.' || column_name FROM (DESCRIBE results)
), found AS (
    SELECT dataset, file_id, file_date, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM objects, json_each(record) AS member
)
SELECT dataset, field, json_type, count(*) AS record_count, count(DISTINCT file_id) AS file_count,
       min(file_date) AS first_date, max(file_date) AS last_date,
       dataset || '.' || lower(field) IN (SELECT name FROM known) AS declared
FROM found
GROUP BY dataset, field, json_type
