-- Every known movie that a rating names, with its exact mean and that mean rounded half away from zero.
means AS (
    SELECT m.id AS movie_id, title, year, count(rating) AS rating_count, sum(rating) / count(rating) AS mean,
           sign(sum(rating)) * floor((200 * abs(sum(rating)) + count(rating)) / (2 * count(rating))) / 100 AS rounded
    FROM movies m JOIN ratings r ON r.movie_id = m.id
    GROUP BY m.id, title, year
)
