SELECT a.id AS appointment_id, c.id AS procedure_id, appointment_datetime, completion_date
FROM appointments a
LEFT JOIN procedures_completed c
       ON c.appointment_id = a.id AND c.employee_id = a.employee_id
      AND completion_date BETWEEN appointment_datetime AND appointment_datetime + INTERVAL 24 HOUR
WHERE status IN ('planned', 'done') AND appointment_datetime IS NOT NULL
