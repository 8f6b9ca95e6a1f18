-- include clinic/typed_posts
,
checked AS (
    SELECT *, status IN ('planned', 'done') AS live, concat_ws(',',
        if(employee_id IN (SELECT id FROM employees), NULL, 'doctor'),
        if(appointment_id IS NULL
           OR EXISTS (FROM appointments a WHERE a.id = p.appointment_id AND a.employee_id = p.employee_id), NULL, 'id'),
        if(patient_id IN (SELECT id FROM patients), NULL, 'patient'),
        if(service_id IN (SELECT id FROM services), NULL, 'service'),
        CASE WHEN appointment_datetime IS NULL THEN 'time' END,
        if(status IN ('planned', 'done', 'cancelled'), NULL, 'status')) AS errors,
        EXISTS (FROM appointments a
                WHERE a.employee_id = p.employee_id AND a.appointment_datetime = p.appointment_datetime
                  AND a.status IN ('planned', 'done') AND a.id IS DISTINCT FROM p.appointment_id) AS held
    FROM posts p
    WHERE form = 'appointment_save'
)
