WITH
-- include ingest/vocabulary_lines
SELECT folder, vocabulary, row_number() OVER (PARTITION BY folder, vocabulary ORDER BY min(line_no)) AS id, name
FROM vocabulary_lines
GROUP BY folder, vocabulary, name
