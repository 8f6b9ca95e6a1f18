SELECT movie_id, title, count(*) AS rating_count, avg(rating) AS avg_rating, max(timestamp) AS last_rated
FROM ratings JOIN movies ON movies.id = movie_id
WHERE rating IS NOT NULL
GROUP BY ALL
