WITH
-- include ingest/delimited_records
SELECT folder, file_name, count(*) FILTER (good) AS accepted, count(line_no) - accepted AS rejected,
       coalesce(sum(rating) FILTER (good), 0) AS rating_sum
FROM headers
LEFT JOIN (SELECT *, user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5 AS good FROM records)
    USING (folder, file_name, table_name)
WHERE table_name = 'ratings'
GROUP BY folder, file_name
