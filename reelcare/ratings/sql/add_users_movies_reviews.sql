WITH posts AS (
    SELECT DISTINCT seq, form, fields.surname, fields.name, fields.gender,
           nullif(fields.email, '') AS email, nullif(fields.title, '') AS title,
           if(regexp_full_match(fields.year, '\d{4}'), try_cast(fields.year AS INTEGER), NULL) AS year,
           if(regexp_full_match(fields.rating, '\d+\.?\d*|\.\d+'), try_cast(fields.rating AS DOUBLE), NULL) AS number
    FROM form_posts
),
all_users AS (
    SELECT id, email FROM users
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY min(seq)), email
    FROM posts ANTI JOIN users USING (email)
    WHERE form = 'user_add' AND surname <> '' AND name <> '' AND gender IN ('male', 'female') AND email IS NOT NULL
    GROUP BY email
),
all_movies AS (
    SELECT id, title, year FROM movies
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM movies) + row_number() OVER (ORDER BY seq), title, year
    FROM posts
    WHERE form = 'movie_add' AND title IS NOT NULL
),
reviews AS (
    SELECT seq,
           (SELECT min(id) FROM all_users u WHERE u.email = p.email) AS user_id,
           (SELECT min(id) FROM all_movies m WHERE m.title = p.title AND m.year = p.year) AS movie_id,
           if(number <= 5, number, NULL) AS rating
    FROM posts p
    WHERE form = 'review_add'
),
accepted AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM ratings) + row_number() OVER (ORDER BY seq) AS rating_id
    FROM reviews
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)
SELECT * FROM reviews LEFT JOIN accepted USING (seq)
