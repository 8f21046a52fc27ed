WITH split AS (
    SELECT file_id, file_date, dataset, regexp_split_to_array(content, '\r?\n') AS parts
    FROM raw_files
    WHERE dataset IN ('drivers')
), lines AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM split
), objects AS (
    SELECT *, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line::JSON END AS record
    FROM lines
    WHERE line <> ''
), versions AS (
    SELECT driverid AS driver_id, driverref AS driver_ref, name.forename, name.surname, nationality,
           NULL::DATE AS file_date, NULL::BIGINT AS file_id, NULL::BIGINT AS line_no
    FROM drivers
    UNION ALL
    SELECT TRY_CAST(regexp_extract(record ->> 'driverId', '^[0-9]+$') AS BIGINT),
           if(json_type(record, '$.driverRef') = 'VARCHAR', record ->> '$.driverRef', NULL),
           if(json_type(record, '$.name.forename') = 'VARCHAR', record ->> '$.name.forename', NULL),
           if(json_type(record, '$.name.surname') = 'VARCHAR', record ->> '$.name.surname', NULL),
           if(json_type(record, '$.nationality') = 'VARCHAR', record ->> '$.nationality', NULL),
           file_date, file_id, line_no
    FROM objects
)
SELECT driver_id, driver_ref, forename, surname, forename || ' ' || surname AS full_name,
       nationality, file_date
FROM versions
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_id ORDER BY file_date DESC, file_id DESC, line_no DESC
) = 1
