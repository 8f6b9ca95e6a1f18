WITH deleted AS (SELECT user_id FROM form_posts JOIN users ON users.id = user_id WHERE form = 'user_delete')
SELECT *
FROM (SELECT 'users' AS table_name, id, id AS user_id FROM users
      UNION ALL SELECT 'ratings', id, user_id FROM ratings
      UNION ALL SELECT 'tags', id, user_id FROM tags)
ANTI JOIN deleted USING (user_id)
