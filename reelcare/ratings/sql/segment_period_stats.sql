SELECT count(*) AS ratings_count,
       sign(sum(rating)) * floor((200 * abs(sum(rating)) + count(rating)) / (2 * count(rating))) / 100 AS avg_rating
FROM ratings
WHERE user_id IN (SELECT id FROM users WHERE gender = 'female')
  AND timestamp >= epoch(DATE '2010-01-01') AND timestamp < epoch(DATE '2013-01-01')
