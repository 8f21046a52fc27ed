WITH files AS (
    SELECT file_id, dataset,
           CASE WHEN json_valid(content) THEN content::JSON END AS document,
           if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS items,
           CASE WHEN regexp_full_match(content, '\s*') OR len(items) = 0 THEN 'empty'
                WHEN len([i FOR i IN items IF json_type(i) = 'OBJECT']) < len(items) THEN 'malformed'
           END AS fault
    FROM raw_files
    WHERE dataset IN ('pit_stops', 'qualifying')
), records AS (
    SELECT file_id, dataset, generate_subscripts(items, 1) AS record_no, unnest(items) AS record
    FROM files
    WHERE fault IS NULL
), typed AS (
    SELECT *,
           TRY_CAST(regexp_extract(record ->> 'raceId', '^-?[0-9]+$') AS BIGINT) AS race_id,
           TRY_CAST(regexp_extract(record ->> 'driverId', '^-?[0-9]+$') AS BIGINT) AS driver_id
    FROM records
)
SELECT file_id, record_no::INT AS record_no, dataset,
       if(race_id IS NULL OR driver_id IS NULL, 'bad_id', 'ok') AS status, race_id, driver_id
FROM typed
UNION ALL
SELECT file_id, 0, dataset, fault, NULL, NULL FROM files WHERE fault IS NOT NULL
