WITH rated AS (
    SELECT * FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
)
SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS shared_movies
FROM rated a JOIN rated b USING (movie_id)
WHERE a.user_id < b.user_id
GROUP BY ALL
HAVING count(*) >= 20
