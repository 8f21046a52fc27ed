WITH split AS (
    SELECT file_id, file_date, dataset, regexp_split_to_array(content, '\r?\n') AS parts
    FROM raw_files
    WHERE dataset IN ('races')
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
), named AS (
    SELECT file_id,
           cells[list_position(header, 'raceId')] AS raceid,
           cells[list_position(header, 'year')] AS year,
           cells[list_position(header, 'round')] AS round,
           cells[list_position(header, 'circuitId')] AS circuitid,
           cells[list_position(header, 'name')] AS name,
           cells[list_position(header, 'date')] AS date,
           cells[list_position(header, 'time')] AS time
    FROM records
    WHERE file_date = DATE '2021-04-04'
)
SELECT file_id,
       TRY_CAST(regexp_extract(raceid, '^-?[0-9]+$') AS BIGINT) AS race_id,
       TRY_CAST(regexp_extract(year, '^-?[0-9]+$') AS INT) AS race_year,
       TRY_CAST(regexp_extract(round, '^-?[0-9]+$') AS INT) AS round,
       TRY_CAST(regexp_extract(circuitid, '^-?[0-9]+$') AS BIGINT) AS circuit_id,
       name,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(date AS DATE) + TRY_CAST(time AS TIME) END AS race_timestamp
FROM named
