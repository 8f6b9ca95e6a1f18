SELECT year(register_date)::INTEGER AS year, count(*) AS cnt FROM users GROUP BY ALL
