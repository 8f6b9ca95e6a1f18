SELECT id, row_number() OVER (ORDER BY movie_id NULLS FIRST, timestamp NULLS FIRST, id) AS new_id FROM ratings
