WITH split AS (
    SELECT file_id, file_date, dataset, regexp_split_to_array(content, '\r?\n') AS parts
    FROM raw_files
    WHERE dataset IN ('circuits', 'races')
), lines AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM split
), fields AS (
    SELECT * EXCLUDE (line),
           [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines
    WHERE line <> ''
), headers AS (
    SELECT file_id, file_date, dataset, cells AS header FROM fields WHERE line_no = 1
), records AS (
    SELECT headers.*, [if(cell IN ('', '\N'), NULL, cell) FOR cell IN cells] AS cells
    FROM fields JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(fields.cells) = len(header)
), cells AS (
    SELECT dataset, file_date, unnest(header) AS column_name, unnest(cells) AS value FROM records
    UNION ALL
    SELECT dataset, file_date, unnest(header), NULL FROM headers
), kinds AS (
    SELECT *,
           CASE WHEN TRY_CAST(regexp_extract(value, '^-?[0-9]+$') AS INT) IS NOT NULL THEN 1
                WHEN TRY_CAST(regexp_extract(value, '^-?[0-9]+$') AS BIGINT) IS NOT NULL THEN 2
                WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN 3
                WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND TRY_CAST(value AS DATE) IS NOT NULL THEN 4
                WHEN value IS NOT NULL THEN 5 END AS kind
    FROM cells
)
SELECT dataset, file_date, column_name,
       CASE WHEN max(kind) <= 3 THEN ['int', 'bigint', 'double'][max(kind)]
            WHEN min(kind) = 4 AND max(kind) = 4 THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM kinds
GROUP BY dataset, file_date, column_name
