SELECT file_id, dataset, file_date, first(file_id) OVER sendings AS original_file_id,
       (file_date - first(file_date) OVER sendings)::INT AS days_later
FROM raw_files
WINDOW sendings AS (PARTITION BY dataset, content ORDER BY file_date, file_id)
QUALIFY file_id <> original_file_id
