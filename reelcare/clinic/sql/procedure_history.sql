WITH
-- include clinic/people
SELECT c.id, employee_id,
       row_number() OVER (PARTITION BY employee_id ORDER BY completion_date DESC NULLS LAST, c.id DESC) AS row_no,
       completion_date, actual_price, notes, appointment_id, s.name AS service_name, v.full_name AS patient_full_name
FROM procedures_completed c
JOIN doctors d ON d.id = employee_id JOIN visitors v ON v.id = patient_id JOIN services s ON s.id = service_id
