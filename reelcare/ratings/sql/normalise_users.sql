WITH
-- include ratings/kept_users
SELECT id, trim(regexp_replace(name, '^[^ ]* ', ''), ' ') AS surname, regexp_extract(name, '^([^ ]*) ', 1) AS name,
       email, register_date, dense_rank() OVER (ORDER BY gender) AS gender_id, gender,
       if(occupation IS NULL, NULL, dense_rank() OVER (ORDER BY occupation NULLS LAST)) AS occupation_id, occupation
FROM kept_users
