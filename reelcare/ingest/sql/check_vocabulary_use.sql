WITH
-- include ingest/loaded_records
,
-- include ingest/vocabulary_lines
,
used AS (
    SELECT folder, 'genres' AS vocabulary, unnest(list_distinct(string_split(v['genres'], '|'))) AS name
    FROM loaded
    WHERE table_name = 'movies'
    UNION ALL
    SELECT folder, 'occupation', v['occupation'] FROM loaded WHERE table_name = 'users'
)
SELECT folder, vocabulary, name, count(*) AS row_count
FROM used
SEMI JOIN (SELECT folder, vocabulary FROM vocabulary_lines) USING (folder, vocabulary)
ANTI JOIN vocabulary_lines USING (folder, vocabulary, name)
WHERE name <> ''
GROUP BY ALL
