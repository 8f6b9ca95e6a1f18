WITH
-- include ratings/kept_users
,
-- include ratings/movie_genres
SELECT 'users' AS table_name, count(*) AS written, (SELECT count(*) FROM users) - count(*) AS rejected FROM kept_users
UNION ALL SELECT 'movies', count(*), 0 FROM movies
UNION ALL SELECT 'ratings', count(*), (SELECT count(*) FROM ratings) - count(*)
          FROM ratings JOIN kept_users u ON u.id = user_id JOIN movies m ON m.id = movie_id WHERE rating BETWEEN 0 AND 5
UNION ALL SELECT 'tags', count(*), (SELECT count(*) FROM tags) - count(*)
          FROM tags JOIN kept_users u ON u.id = user_id JOIN movies m ON m.id = movie_id WHERE tag IS NOT NULL
UNION ALL SELECT 'genders', count(DISTINCT gender), 0 FROM kept_users
UNION ALL SELECT 'occupations', count(DISTINCT occupation), 0 FROM kept_users
UNION ALL SELECT 'genres', count(DISTINCT genre), 0 FROM movie_genres
UNION ALL SELECT 'movie_genres', count(*), 0 FROM movie_genres
