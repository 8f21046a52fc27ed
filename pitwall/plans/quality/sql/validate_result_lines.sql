WITH split AS (
    SELECT file_id, file_date, dataset, regexp_split_to_array(content, '\r?\n') AS parts
    FROM raw_files
    WHERE dataset IN ('results')
), lines AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM split
), objects AS (
    SELECT *, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line::JSON END AS record
    FROM lines
    WHERE line <> ''
), typed AS (
    SELECT file_id, line_no,
           TRY_CAST(regexp_extract(record ->> 'resultId', '^-?[0-9]+$') AS BIGINT) AS result_id,
           TRY_CAST(regexp_extract(record ->> 'raceId', '^-?[0-9]+$') AS BIGINT) AS race_id,
           TRY_CAST(regexp_extract(record ->> 'driverId', '^-?[0-9]+$') AS BIGINT) AS driver_id,
           TRY_CAST(regexp_extract(record ->> 'constructorId', '^-?[0-9]+$') AS BIGINT)
               AS constructor_id,
           TRY_CAST(regexp_extract(record ->> 'position', '^-?[0-9]+$') AS INT) AS position,
           TRY_CAST(
               regexp_extract(record ->> 'points', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS FLOAT
           ) AS points,
           CASE WHEN record IS NULL THEN 'malformed'
                WHEN list_count([result_id, race_id, driver_id, constructor_id]) < 4 THEN 'bad_id'
                WHEN position IS NULL AND (record ->> 'position') <> '\N' THEN 'bad_value'
                WHEN points IS NULL AND (record ->> 'points') <> '\N' THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM objects
)
SELECT file_id, line_no::INT AS line_no, status,
       if(status = 'ok', COLUMNS(* EXCLUDE (file_id, line_no, status)), NULL)
FROM typed
