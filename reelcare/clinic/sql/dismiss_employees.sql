WITH
-- include clinic/typed_posts
SELECT e.id, if(seq IS NULL, e.status, 'dismissed') AS status,
       if(seq IS NULL, e.dismissal_date, p.dismissal_date) AS dismissal_date, seq AS applied_seq
FROM employees e
LEFT JOIN (SELECT * FROM posts WHERE form = 'employee_dismiss') p
       ON p.employee_id = e.id AND p.dismissal_date >= coalesce(e.hire_date, DATE '0001-01-01')
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY seq DESC) = 1
