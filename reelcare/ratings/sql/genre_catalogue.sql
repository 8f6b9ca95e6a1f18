WITH
-- include ratings/movie_genres
SELECT genre, count(*) AS movie_count FROM movie_genres GROUP BY genre
