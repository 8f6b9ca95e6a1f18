WITH
-- include clinic/people
,
records AS (
    SELECT r.*, s.name AS service_name, v.full_name AS patient_full_name
    FROM (SELECT 'appointment_delete' AS form, id AS record_id, employee_id, patient_id, service_id,
                 appointment_datetime AS record_time
          FROM appointments
          UNION ALL
          SELECT 'procedure_delete', id, employee_id, patient_id, service_id, completion_date
          FROM procedures_completed) r
    JOIN visitors v ON v.id = patient_id JOIN services s ON s.id = service_id
)
SELECT seq, form, record_id, service_id IS NOT NULL AS found, record_time, service_name, patient_full_name
FROM (SELECT DISTINCT seq, form, employee_id, if(form = 'appointment_delete', appointment_id, procedure_id) AS record_id
      FROM form_posts WHERE form IN ('appointment_delete', 'procedure_delete'))
LEFT JOIN records USING (form, record_id, employee_id)
