-- The lines of every table file as arrays of values, beside the column names of that file.
headers AS (
    SELECT folder, file_name, split_part(file_name, '.', 1) AS table_name, min(line_no) AS header_no,
           regexp_replace(arg_min(line, line_no), '^\x{FEFF}', '') AS header
    FROM dataset_lines
    WHERE regexp_full_match(file_name, '(movies|ratings|tags|users)\.(csv|txt)')
    GROUP BY folder, file_name
),
dialects AS (
    SELECT *,
           file_name = min(file_name) OVER (PARTITION BY folder, table_name) AS chosen,
           len(string_split(header, ',')) AS commas,
           len(string_split(header, ';')) AS semicolons,
           len(string_split(header, chr(9))) AS tabs,
           CASE WHEN table_name = 'users' THEN '|'
                WHEN commas >= greatest(semicolons, tabs) THEN ','
                WHEN semicolons >= tabs THEN ';'
                ELSE chr(9) END AS d
    FROM headers
),
split_lines AS (
    SELECT folder, file_name, table_name, chosen, line_no, line_no = header_no AS is_header,
           regexp_extract_all(if(is_header, header, line) || d, '((?:"(?:[^"]|"")*")?[^' || d || ']*)[' || d || ']', 1)
               AS quoted,
           [replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_replace(f, '^"(?:[^"]|"")*"', '')
            FOR f IN quoted]
               AS unquoted,
           if(table_name = 'users', unquoted,
              [regexp_replace(f, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') FOR f IN unquoted]) AS trimmed,
           [nullif(f, '') FOR f IN trimmed] AS cells
    FROM dataset_lines JOIN dialects USING (folder, file_name)
    WHERE line <> '' OR line_no = header_no
),
named_cells AS (
    SELECT r.folder, r.file_name, r.table_name, r.chosen, r.line_no, list_distinct(h.cells) AS names,
           map(names, [r.cells[list_position(h.cells, n)] FOR n IN names]) AS v
    FROM split_lines r JOIN split_lines h USING (folder, file_name)
    WHERE h.is_header AND NOT r.is_header
),
records AS (
    SELECT *,
           [if(regexp_full_match(t, '-?[0-9]+'), try_cast(t AS BIGINT), NULL) FOR t IN [
               if(table_name = 'movies', coalesce(v['id'], v['movieId'], v['movie_id']), v['id']),
               coalesce(v['userId'], v['user_id'], v['userid']),
               coalesce(v['movieId'], v['movie_id'], v['movieid']),
               coalesce(v['timestamp'], v['time'], v['ts']),
               coalesce(v['year'], regexp_extract(v['title'], '\(([0-9]{4})\)$', 1))]] AS numbers,
           numbers[1] AS own_id, numbers[2] AS user_id, numbers[3] AS movie_id, numbers[4] AS "timestamp",
           try_cast(numbers[5] AS INTEGER) AS "year",
           if(regexp_full_match(v['rating'], '-?([0-9]+\.?[0-9]*|\.[0-9]+)'), try_cast(v['rating'] AS DOUBLE), NULL)
               AS rating
    FROM named_cells
)
