SELECT id AS movie_id, title, year FROM movies QUALIFY year = max(year) OVER ()
