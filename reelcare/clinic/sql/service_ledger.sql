WITH
-- include clinic/people
SELECT c.id AS procedure_id,
       row_number() OVER (ORDER BY surname NULLS FIRST, completion_date NULLS FIRST, c.id) AS row_no,
       d.id AS doctor_id, full_name AS doctor_full_name, completion_date::DATE AS work_date, s.name AS service_name,
       actual_price::VARCHAR AS price
FROM procedures_completed c JOIN doctors d ON d.id = employee_id JOIN services s ON s.id = service_id
