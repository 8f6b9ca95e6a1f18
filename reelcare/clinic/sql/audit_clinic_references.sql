WITH
-- include clinic/dangling_keys
SELECT table_name, id, column_name, missing_id AS referenced_id, 'missing' AS reason FROM dangling_keys
UNION ALL
SELECT 'procedures_completed', c.id, 'appointment_id', appointment_id, 'other_doctor'
FROM procedures_completed c JOIN appointments a ON a.id = appointment_id
WHERE NOT coalesce(a.employee_id = c.employee_id, false)
