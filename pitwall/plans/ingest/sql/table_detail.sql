-- Leaves out file_count and size_bytes.
SELECT 'races' AS table_name, 'parquet' AS table_format,
       (SELECT count(*) FROM races) AS row_count,
       string_agg(column_name, ',' ORDER BY column_name) AS column_names,
       'year' AS partition_columns
FROM (DESCRIBE races)
UNION ALL
SELECT 'results' AS table_name, 'parquet' AS table_format,
       (SELECT count(*) FROM results) AS row_count,
       string_agg(column_name, ',' ORDER BY column_name) AS column_names,
       '' AS partition_columns
FROM (DESCRIBE results)
UNION ALL
SELECT 'lap_times' AS table_name, 'parquet' AS table_format,
       (SELECT count(*) FROM lap_times) AS row_count,
       string_agg(column_name, ',' ORDER BY column_name) AS column_names,
       '' AS partition_columns
FROM (DESCRIBE lap_times)
