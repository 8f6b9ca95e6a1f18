WITH
-- include ingest/loaded_records
SELECT folder, table_name, file_name AS source_file, coalesce(seen, 0) AS records, coalesce(written, 0) AS loaded,
       coalesce(seen, 0) - coalesce(written, 0) AS rejected
FROM (SELECT DISTINCT folder, unnest(['movies', 'ratings', 'tags', 'users']) AS table_name FROM dataset_lines)
LEFT JOIN (SELECT * FROM dialects WHERE chosen) USING (folder, table_name)
LEFT JOIN (SELECT folder, table_name, count(*) AS seen FROM records WHERE chosen GROUP BY ALL)
    USING (folder, table_name)
LEFT JOIN (SELECT folder, table_name, count(*) AS written FROM loaded GROUP BY ALL) USING (folder, table_name)
