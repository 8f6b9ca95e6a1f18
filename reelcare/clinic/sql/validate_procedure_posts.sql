WITH
-- include clinic/checked_procedure_posts
SELECT seq, errors = '' AS valid, errors FROM checked
