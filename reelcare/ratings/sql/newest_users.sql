SELECT row_number() OVER (ORDER BY register_date DESC NULLS LAST, id) AS row_no, id AS user_id,
       trim(regexp_replace(name, '^[^ ]* ', ''), ' ') || ' ' || regexp_extract(name, '^([^ ]*) ', 1)
           || '|' || strftime(register_date, '%Y-%m-%d') AS line
FROM users
QUALIFY row_no <= 10
