-- include clinic/typed_posts
,
checked AS (
    SELECT *, concat_ws(',',
        if(employee_id IN (SELECT id FROM employees), NULL, 'doctor'),
        if(procedure_id IS NULL
           OR EXISTS (FROM procedures_completed c WHERE c.id = p.procedure_id AND c.employee_id = p.employee_id),
           NULL, 'id'),
        if(linked_appointment IS NULL
           OR EXISTS (FROM appointments a WHERE a.id = p.link AND a.employee_id = p.employee_id), NULL, 'appointment'),
        if(patient_id IN (SELECT id FROM patients), NULL, 'patient'),
        if(service_id IN (SELECT id FROM services), NULL, 'service'),
        CASE WHEN actual_price IS NULL THEN 'price' END,
        CASE WHEN completion_date IS NULL THEN 'time' END) AS errors
    FROM posts p
    WHERE form = 'procedure_save'
)
