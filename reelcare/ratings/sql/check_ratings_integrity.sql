WITH events AS (
    SELECT 'ratings' AS table_name, id, user_id, movie_id,
           CASE WHEN rating IS NULL THEN 'rating_null' WHEN rating NOT BETWEEN 0 AND 5 THEN 'rating_range' END AS own
    FROM ratings
    UNION ALL
    SELECT 'tags', id, user_id, movie_id, CASE WHEN tag IS NULL THEN 'tag_null' END FROM tags
),
judged AS (
    SELECT table_name, id, [
        own,
        CASE WHEN user_id IS NULL THEN 'user_id_null' WHEN user_id NOT IN (SELECT id
            FROM users) THEN 'user_missing' END,
        CASE WHEN movie_id IS NULL THEN 'movie_id_null'
             WHEN movie_id NOT IN (SELECT id FROM movies) THEN 'movie_missing' END] AS rules
    FROM events
    UNION ALL
    SELECT 'users', id, [
        CASE WHEN name IS NULL THEN 'name_null' END,
        CASE WHEN email IS NULL THEN 'email_null' WHEN id > min(id) OVER (PARTITION BY email) THEN 'email_repeated' END,
        CASE WHEN gender IS NULL THEN 'gender_null' WHEN gender NOT IN ('male', 'female') THEN 'gender_value' END]
    FROM users
)
SELECT * FROM (SELECT table_name, id, unnest(rules) AS rule FROM judged) WHERE rule IS NOT NULL
