-- The distinct genres of each movie.
movie_genres AS (
    SELECT DISTINCT * FROM (SELECT id AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)
