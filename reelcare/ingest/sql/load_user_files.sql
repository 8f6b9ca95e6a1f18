WITH
-- include ingest/loaded_records
SELECT folder, id, v['name'] AS name, v['email'] AS email, v['gender'] AS gender,
       if(regexp_full_match(v['register_date'], '\d{4}-\d\d-\d\d') AND v['register_date'] >= '0001',
          try_cast(v['register_date'] AS DATE), NULL) AS register_date,
       v['occupation'] AS occupation
FROM loaded
WHERE table_name = 'users'
