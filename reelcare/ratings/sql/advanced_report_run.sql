WITH
-- include ratings/movie_means
,
known AS (SELECT ratings.* FROM ratings JOIN users ON users.id = user_id JOIN movies ON movies.id = movie_id),
pairs AS (
    SELECT (sum(times) * sum(times) - sum(times * times)) // 2 AS pairs
    FROM (SELECT movie_id, count(*) AS times FROM known GROUP BY movie_id, user_id)
    GROUP BY movie_id
),
latest AS (SELECT DISTINCT ON (user_id) id FROM ratings ORDER BY timestamp DESC NULLS LAST, id DESC)
SELECT 'co_rating_pairs' AS report, least(coalesce(sum(pairs), 0), 100)::BIGINT AS row_count FROM pairs
UNION ALL SELECT 'latest_rating_per_user', least(count(*), 10) FROM latest JOIN known USING (id)
UNION ALL SELECT 'best_and_worst_movies', count(*)
          FROM (FROM means QUALIFY mean IN (max(mean) OVER (), min(mean) OVER ()))
UNION ALL SELECT 'segment_period_stats', 1
UNION ALL SELECT 'movie_leaderboard', least(count(*), 20) FROM means
UNION ALL SELECT 'newest_users', least(count(*), 10) FROM users
UNION ALL SELECT 'movie_genre_rows', coalesce(sum(len(regexp_extract_all(genres, '[^|]+'))), 0)::BIGINT FROM movies
UNION ALL SELECT 'multiplication_grid', 100
