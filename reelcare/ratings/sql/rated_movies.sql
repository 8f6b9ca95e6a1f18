SELECT row_number() OVER (ORDER BY year NULLS FIRST, title, id) AS row_no, id AS movie_id, title, year
FROM movies
WHERE id IN (SELECT movie_id FROM ratings)
QUALIFY row_no <= 10
