-- include ingest/delimited_records
,
-- The records of the chosen files that a load keeps, with their final id.
kept AS (
    SELECT *
    FROM records
    WHERE chosen AND CASE table_name WHEN 'movies' THEN v['title'] IS NOT NULL
                                     WHEN 'users' THEN own_id IS NOT NULL
                                     ELSE own_id IS NOT NULL OR NOT list_contains(names, 'id') END
    QUALIFY own_id IS NULL OR line_no = min(line_no) OVER (PARTITION BY folder, file_name, own_id)
),
loaded AS (
    SELECT *,
           coalesce(own_id, coalesce(max(own_id) OVER (PARTITION BY folder, file_name), 0)
                            + row_number() OVER (PARTITION BY folder, file_name, own_id ORDER BY line_no)) AS id
    FROM kept
)
