SELECT c.id, appointment_id, c.employee_id, a.employee_id AS booked_employee_id,
       if(a.id IS NULL, 'missing', 'other_doctor') AS reason
FROM procedures_completed c LEFT JOIN appointments a ON a.id = appointment_id
WHERE appointment_id IS NOT NULL AND NOT coalesce(a.employee_id = c.employee_id, false)
