WITH
-- include ratings/movie_genres
SELECT genre, make_timestamp(timestamp * 1000000)::DATE AS rating_date, count(*) AS rating_count,
       avg(rating) AS avg_rating
FROM ratings JOIN movie_genres USING (movie_id)
WHERE rating BETWEEN 0 AND 5 AND timestamp BETWEEN -62135596800 AND 253402300799
GROUP BY ALL
