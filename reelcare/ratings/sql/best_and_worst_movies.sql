WITH
-- include ratings/movie_means
SELECT movie_id, row_number() OVER (ORDER BY year NULLS FIRST, title, movie_id) AS row_no, title, year,
       rounded AS avg_rating, if(mean = highest, 'yes', 'no') AS recommended
FROM (SELECT *, max(mean) OVER () AS highest, min(mean) OVER () AS lowest FROM means)
WHERE mean IN (highest, lowest)
