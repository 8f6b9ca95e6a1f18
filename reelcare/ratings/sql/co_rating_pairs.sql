WITH raters AS (
    SELECT movie_id, title, user_id, name
    FROM ratings JOIN users ON users.id = user_id JOIN movies ON movies.id = movie_id
),
-- Titles that come after a hundred pairs have been passed cannot appear.
titles AS (
    SELECT title
    FROM (SELECT title, count(DISTINCT user_id) - 1 AS at_least FROM raters GROUP BY movie_id, title)
    GROUP BY title
    QUALIFY sum(sum(at_least)) OVER (ORDER BY title) - sum(at_least) < 100
),
pairs AS (
    SELECT a.name AS user1, b.name AS user2, title
    FROM raters a JOIN titles USING (title) JOIN raters b USING (movie_id, title)
    WHERE a.user_id < b.user_id
    ORDER BY title, user1 NULLS FIRST, user2 NULLS FIRST
    LIMIT 100
)
SELECT row_number() OVER (ORDER BY title, user1 NULLS FIRST, user2 NULLS FIRST) AS row_no, * FROM pairs
