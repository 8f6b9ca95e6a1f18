-- The users that the normalised schema admits.
kept_users AS (
    SELECT * FROM users
    WHERE name IS NOT NULL AND email IS NOT NULL AND gender IN ('male', 'female')
    QUALIFY id = min(id) OVER (PARTITION BY email)
)
