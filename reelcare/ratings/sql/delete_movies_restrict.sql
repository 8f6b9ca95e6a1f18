SELECT movie_id,
       CASE WHEN movie_id NOT IN (SELECT id FROM movies) THEN 'unknown'
            WHEN count(r.id) > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       count(r.id) AS rating_count
FROM (SELECT DISTINCT movie_id FROM form_posts WHERE form = 'movie_delete' AND movie_id IS NOT NULL)
LEFT JOIN ratings r USING (movie_id)
GROUP BY movie_id
