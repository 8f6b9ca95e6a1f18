SELECT row_number() OVER (ORDER BY year NULLS FIRST, title, tag NULLS FIRST) AS row_no, title, year, tag
FROM tags JOIN movies ON movies.id = movie_id
QUALIFY row_no <= 40
