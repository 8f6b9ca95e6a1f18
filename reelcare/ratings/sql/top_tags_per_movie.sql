SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY user_count DESC, folded) AS row_no, folded AS tag,
       user_count
FROM (SELECT movie_id, lower(trim(tag, ' ')) AS folded, count(DISTINCT user_id) AS user_count
      FROM tags WHERE user_id IS NOT NULL AND movie_id IN (SELECT id FROM movies) GROUP BY ALL)
WHERE folded <> ''
QUALIFY row_no <= 3
