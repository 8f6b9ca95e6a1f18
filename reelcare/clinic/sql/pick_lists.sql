WITH
-- include clinic/people
,
entries AS (
    SELECT 'employees' AS list_name, id, full_name AS label, surname, name, patronymic FROM doctors
    UNION ALL SELECT 'patients', id, full_name, surname, name, patronymic FROM visitors
    UNION ALL SELECT 'services', id, name, NULL, name, NULL FROM services
    UNION ALL SELECT 'specializations', id, name, NULL, name, NULL FROM clinic_lookups WHERE kind = 'specialization'
)
SELECT list_name, id, NULL::BIGINT AS doctor_id,
       row_number() OVER (PARTITION BY list_name ORDER BY surname NULLS FIRST, name NULLS FIRST,
           patronymic NULLS FIRST, id)
           AS row_no,
       label
FROM entries
UNION ALL
SELECT 'bookings', id, employee_id,
       row_number() OVER (PARTITION BY employee_id ORDER BY appointment_datetime DESC NULLS LAST, id DESC),
       strftime(appointment_datetime, '%Y-%m-%d %H:%M:%S')
FROM appointments
WHERE employee_id IN (SELECT id FROM employees)
