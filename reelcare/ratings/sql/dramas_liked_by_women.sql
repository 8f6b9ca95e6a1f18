SELECT title, year, count(*) AS cnt, row_number() OVER (ORDER BY year, title) AS row_no
FROM ratings JOIN users ON users.id = user_id JOIN movies ON movies.id = movie_id
WHERE rating >= 4.5 AND gender = 'female' AND year > 2005 AND regexp_full_match(genres, '[Dd][Rr][Aa][Mm][Aa]')
GROUP BY title, year
