WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.user_id AS user1, b.user_id AS user2, count(*) / (a.size + b.size - count(*)) AS similarity
FROM rated a JOIN rated b USING (movie_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
