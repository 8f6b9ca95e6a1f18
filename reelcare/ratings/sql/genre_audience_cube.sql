WITH
-- include ratings/movie_genres
SELECT genre, ['both', 'gender', 'occupation', 'all'][grouping(gender, occupation) + 1] AS level, gender, occupation,
       count(*) AS rating_count, count(DISTINCT user_id) AS user_count, count(*) FILTER (rating >= 4.5) AS liked_count,
       avg(rating) AS avg_rating
FROM ratings JOIN users ON users.id = user_id JOIN movie_genres USING (movie_id)
WHERE rating BETWEEN 0 AND 5
GROUP BY genre, CUBE (gender, occupation)
