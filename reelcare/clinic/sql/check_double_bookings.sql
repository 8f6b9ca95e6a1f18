SELECT id, employee_id, appointment_datetime, min(id) OVER slot AS first_id, count(*) OVER slot AS group_size
FROM appointments
WHERE status IN ('planned', 'done') AND employee_id IS NOT NULL AND appointment_datetime IS NOT NULL
WINDOW slot AS (PARTITION BY employee_id, appointment_datetime)
QUALIFY group_size > 1
