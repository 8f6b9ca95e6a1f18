SELECT *
FROM (SELECT year(register_date)::INTEGER AS year, count(*) AS cnt FROM users GROUP BY ALL)
QUALIFY cnt IN (max(cnt) OVER (), min(cnt) OVER ())
