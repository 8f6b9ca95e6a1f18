WITH
-- include clinic/loaded_rows
SELECT 'appointments' AS table_name, id, b.status IS NOT NULL AS loaded,
       if(b.status = 'planned' AND id IN (SELECT appointment_id FROM work), 'done', b.status) AS final_status
FROM appointments LEFT JOIN bookings b USING (id)
UNION ALL SELECT 'clinic_lookups', id, id IN (SELECT id FROM lookups), NULL FROM clinic_lookups
UNION ALL SELECT 'employees', id, id IN (FROM staff), NULL FROM employees
UNION ALL SELECT 'services', id, id IN (FROM offers), NULL FROM services
UNION ALL SELECT 'patients', id, id IN (FROM cards), NULL FROM patients
UNION ALL SELECT 'procedures_completed', id, id IN (SELECT id FROM work), NULL FROM procedures_completed
