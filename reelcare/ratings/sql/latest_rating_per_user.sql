WITH latest AS (SELECT DISTINCT ON (user_id) * FROM ratings ORDER BY timestamp DESC NULLS LAST, id DESC)
SELECT row_number() OVER (ORDER BY timestamp DESC NULLS LAST, latest.id DESC) AS row_no, user_id, title, name, rating,
       CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(timestamp * 1000000)::DATE END
           AS rating_date
FROM latest JOIN users ON users.id = user_id JOIN movies ON movies.id = movie_id
QUALIFY row_no <= 10
