SELECT row_number() OVER (ORDER BY name NULLS FIRST, title, rating NULLS FIRST, ratings.id) AS row_no,
       ratings.id AS rating_id, name, title, year, rating,
       CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(timestamp * 1000000) END
           AS rating_date
FROM ratings JOIN users ON users.id = user_id JOIN movies ON movies.id = movie_id
QUALIFY row_no <= 50
