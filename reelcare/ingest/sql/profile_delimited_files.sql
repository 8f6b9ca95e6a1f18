WITH headers AS (
    SELECT folder, file_name, min(line_no) AS header_no,
           regexp_replace(arg_min(line, line_no), '^\x{FEFF}', '') AS text,
           file_name = min(file_name) OVER (PARTITION BY folder, split_part(file_name, '.', 1)) AS chosen
    FROM dataset_lines
    WHERE regexp_full_match(file_name, '(movies|ratings|tags|users)\.(csv|txt)')
    GROUP BY folder, file_name
),
dialects AS (
    SELECT *, [',', ';', chr(9), '|'] AS options, [len(string_split(text, o)) FOR o IN options] AS counts,
           list_position(counts, list_max(counts)) AS best, options[best] AS d,
           '((?:"(?:[^"]|"")*")?[^' || d || ']*)[' || d || ']' AS field,
           [if(f LIKE '"%', replace(regexp_replace(f, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), f)
            FOR f IN regexp_extract_all(text || d, field, 1)] AS names
    FROM headers
),
measured AS (
    SELECT folder, file_name, chosen, ['comma', 'semicolon', 'tab', 'pipe'][best] AS delimiter,
           array_to_string([regexp_replace(n, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') FOR n IN names], ',')
               AS header,
           line_no > header_no AND line = '' AS is_empty,
           if(line_no > header_no AND line <> '', len(regexp_extract_all(line || d, field)) - len(names), NULL)
               AS surplus
    FROM dataset_lines JOIN dialects USING (folder, file_name)
)
SELECT folder, file_name, chosen, delimiter, header, count(surplus) AS records,
       count(*) FILTER (is_empty) AS empty_lines,
       count(*) FILTER (surplus < 0) AS short_records, count(*) FILTER (surplus > 0) AS long_records
FROM measured
GROUP BY ALL
