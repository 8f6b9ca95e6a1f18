WITH
-- include clinic/people
SELECT a.id, employee_id,
       row_number() OVER (PARTITION BY employee_id ORDER BY appointment_datetime NULLS FIRST, a.id) AS row_no,
       appointment_datetime, a.status, notes, v.full_name AS patient_full_name, s.name AS service_name
FROM appointments a
JOIN doctors d ON d.id = employee_id JOIN visitors v ON v.id = patient_id JOIN services s ON s.id = service_id
