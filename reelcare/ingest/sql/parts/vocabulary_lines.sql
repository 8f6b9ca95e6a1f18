-- The non-empty values of the one-value-per-line files.
vocabulary_lines AS (
    SELECT folder, split_part(file_name, '.', 1) AS vocabulary, line_no,
           line_no = min(line_no) OVER (PARTITION BY folder, file_name) AS is_first,
           if(is_first, regexp_replace(line, '^\x{FEFF}', ''), line) AS text,
           regexp_replace(text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name
    FROM dataset_lines
    WHERE file_name IN ('genres.txt', 'occupation.txt')
    QUALIFY name <> ''
)
