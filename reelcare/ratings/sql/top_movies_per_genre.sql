WITH
-- include ratings/movie_genres
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, rating_count DESC, movie_id) AS row_no,
       movie_id, title, rating_count, avg_rating
FROM (SELECT movie_id, count(*) AS rating_count, sum(rating) / count(*) AS avg_rating
      FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY movie_id HAVING count(*) >= 10)
JOIN movie_genres USING (movie_id)
JOIN movies ON movies.id = movie_id
QUALIFY row_no <= 10
