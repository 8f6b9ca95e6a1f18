WITH
-- include clinic/dangling_keys
SELECT * FROM dangling_keys
