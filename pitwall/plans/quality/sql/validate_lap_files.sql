WITH split AS (
    SELECT file_id, file_date, dataset, regexp_split_to_array(content, '\r?\n') AS parts
    FROM raw_files
    WHERE dataset IN ('lap_times')
), lines AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM split
), typed AS (
    SELECT file_id, line_no,
           [if(field IN ('', '\N'), NULL, field) FOR field IN string_split(line, ',')] AS f,
           TRY_CAST(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS race_id,
           TRY_CAST(regexp_extract(f[2], '^-?[0-9]+$') AS BIGINT) AS driver_id,
           TRY_CAST(regexp_extract(f[3], '^-?[0-9]+$') AS INT) AS lap,
           TRY_CAST(regexp_extract(f[4], '^-?[0-9]+$') AS INT) AS position,
           f[5] AS time,
           TRY_CAST(regexp_extract(f[6], '^-?[0-9]+$') AS INT) AS milliseconds,
           CASE WHEN len(f) <> 6 THEN 'field_count'
                WHEN list_count([race_id, driver_id, lap, position, milliseconds])
                     < list_count([f[1], f[2], f[3], f[4], f[6]]) THEN 'bad_number'
                WHEN list_count(f[1:3]) < 3 THEN 'missing_key'
                ELSE 'ok' END AS status
    FROM lines
    WHERE line <> ''
)
SELECT file_id, line_no::INT AS line_no, status,
       if(status = 'ok', COLUMNS(* EXCLUDE (file_id, line_no, status, f)), NULL)
FROM typed
