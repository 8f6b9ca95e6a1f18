SELECT * FROM (SELECT id AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''
