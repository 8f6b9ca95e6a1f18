WITH
-- include ratings/movie_means
SELECT row_number() OVER (ORDER BY year NULLS FIRST, title, movie_id) AS row_no, movie_id, title, year,
       rounded AS avg_rating, dense_rank() OVER (ORDER BY mean DESC NULLS LAST) AS rank_by_avg
FROM means
QUALIFY row_no <= 20
