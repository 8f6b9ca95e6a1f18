WITH
-- include ratings/movie_genres
,
added AS (
    SELECT (SELECT coalesce(max(id), 0) FROM movies) + row_number() OVER (ORDER BY seq) AS movie_id, genres, seq
    FROM (SELECT DISTINCT seq, fields.genres FROM form_posts WHERE form = 'movie_add' AND fields.title <> '')
)
SELECT DISTINCT *
FROM (SELECT movie_id, unnest(genres) AS genre, seq FROM added)
WHERE genre IN (SELECT genre FROM movie_genres)
