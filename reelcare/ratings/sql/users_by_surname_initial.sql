SELECT row_number() OVER (ORDER BY register_date NULLS FIRST, id) AS row_no, id AS user_id, name, register_date
FROM users
WHERE regexp_matches(name, '^([^ ]* A|A[^ ]*$)')
QUALIFY row_no <= 5
