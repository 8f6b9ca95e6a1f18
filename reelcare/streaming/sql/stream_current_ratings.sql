SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, id AS rating_id, rating, timestamp
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
ORDER BY timestamp DESC NULLS LAST, id DESC
