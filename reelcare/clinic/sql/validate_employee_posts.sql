WITH
-- include clinic/checked_employee_posts
SELECT seq, errors = '' AS valid, errors FROM checked
