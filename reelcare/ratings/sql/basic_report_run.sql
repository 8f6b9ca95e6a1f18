WITH details AS (SELECT * FROM ratings JOIN users ON users.id = user_id JOIN movies ON movies.id = movie_id),
years AS (SELECT count(*) AS cnt FROM users GROUP BY year(register_date))
SELECT 'rated_movies' AS report, least(count(*), 10) AS row_count FROM movies SEMI JOIN ratings ON movies.id = movie_id
UNION ALL SELECT 'users_by_surname_initial', least(count(*), 5) FROM users
          WHERE regexp_matches(name, '^([^ ]* A|A[^ ]*$)')
UNION ALL SELECT 'rating_details', least(count(*), 50) FROM details
UNION ALL SELECT 'movie_tag_list', least(count(*), 40) FROM tags JOIN movies ON movies.id = movie_id
UNION ALL SELECT 'newest_movies', count(*) FROM (SELECT year FROM movies QUALIFY year = max(year) OVER ())
UNION ALL SELECT 'dramas_liked_by_women', count(DISTINCT (title, year)) FROM details
          WHERE rating >= 4.5 AND gender = 'female' AND year > 2005
              AND regexp_full_match(genres, '[Dd][Rr][Aa][Mm][Aa]')
UNION ALL SELECT 'registrations_by_year', count(*) FROM years
UNION ALL SELECT 'registration_extremes', count(*) FROM (FROM years QUALIFY cnt IN (max(cnt) OVER (), min(cnt) OVER ()))
