WITH
-- include ratings/movie_means
SELECT movie_id, title, year, rating_count, mean AS avg_rating,
       dense_rank() OVER (ORDER BY mean DESC NULLS LAST) AS rank_by_avg
FROM means
