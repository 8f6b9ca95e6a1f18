WITH
-- include clinic/people
SELECT DISTINCT seq, employee_id, d.id IS NOT NULL AS found, full_name, l.name AS specialization_name
FROM form_posts
LEFT JOIN (doctors d JOIN clinic_lookups l ON l.id = specialization_id AND kind = 'specialization')
       ON d.id = employee_id
WHERE form = 'employee_delete'
