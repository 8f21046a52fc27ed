WITH ids (dataset, id_name) AS (
    VALUES ('circuits', 'circuitId'), ('races', 'raceId'), ('constructors', 'constructorId'),
           ('drivers', 'driverId'), ('results', 'resultId'), ('qualifying', 'qualifyId'),
           ('pit_stops', 'raceId'), ('lap_times', 'raceId')
), files AS (
    SELECT *, regexp_split_to_array(content, '\r?\n') AS parts
    FROM raw_files JOIN ids USING (dataset)
), lines AS (
    SELECT file_id, file_date, dataset, id_name,
           generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM files
), fields AS (
    SELECT *, [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines
    WHERE dataset IN ('circuits', 'races')
), documents AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document,
           if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS items
    FROM files
    WHERE dataset IN ('pit_stops', 'qualifying')
), objects AS (
    SELECT file_date, dataset, id_name,
           CASE WHEN json_valid(line) THEN line::JSON END AS record
    FROM lines
    WHERE line <> '' AND dataset IN ('constructors', 'drivers', 'results')
    UNION ALL
    SELECT file_date, dataset, id_name,
           unnest(if(len([i FOR i IN items IF json_type(i) = 'OBJECT']) = len(items),
                     items, [NULL]))
    FROM documents
), texts AS (
    SELECT file_date, dataset,
           [record ->> id_name, if(dataset = 'pit_stops', record ->> 'driverId', '0'),
            if(dataset = 'pit_stops', record ->> 'stop', '0')] AS key
    FROM objects
    UNION ALL
    SELECT f.file_date, f.dataset,
           [if(len(f.cells) = len(h.cells), f.cells[list_position(h.cells, f.id_name)], NULL),
            '0', '0']
    FROM fields AS f JOIN fields AS h ON h.file_id = f.file_id AND h.line_no = 1
    WHERE f.line_no > 1 AND f.line <> ''
    UNION ALL
    SELECT file_date, dataset, if(len(string_split(line, ',')) = 6, string_split(line, ','), NULL)
    FROM lines
    WHERE line <> '' AND dataset = 'lap_times'
), records AS (
    SELECT file_date, dataset,
           TRY_CAST(regexp_extract(key[1], '^[0-9]+$') AS BIGINT) || ' '
           || TRY_CAST(regexp_extract(key[2], '^[0-9]+$') AS BIGINT) || ' '
           || TRY_CAST(regexp_extract(key[3], '^[0-9]+$') AS INT) AS key
    FROM texts
)
SELECT d.file_date, d.dataset,
       count(r.key) FILTER (r.file_date = d.file_date) AS accepted,
       count(*) FILTER (r.file_date = d.file_date AND r.key IS NULL) AS rejected,
       count(DISTINCT r.key) AS stored_rows
FROM (SELECT DISTINCT file_date, dataset FROM files) AS d
LEFT JOIN records AS r ON r.dataset = d.dataset AND r.file_date <= d.file_date
GROUP BY d.file_date, d.dataset
