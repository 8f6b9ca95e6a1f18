SELECT bound, user_id, count(*) AS row_count
FROM (SELECT unnest(['min', 'max']) AS bound, unnest([min(user_id), max(user_id)]) AS user_id FROM ratings)
JOIN ratings USING (user_id)
GROUP BY ALL
