WITH deleted AS (
    SELECT a.id FROM appointments a JOIN form_posts p ON p.appointment_id = a.id AND p.employee_id = a.employee_id
    WHERE form = 'appointment_delete'
)
SELECT 'appointments' AS table_name, id, id AS appointment_id FROM appointments ANTI JOIN deleted USING (id)
UNION ALL
SELECT 'procedures_completed', id, if(appointment_id IN (FROM deleted), NULL, appointment_id) FROM procedures_completed
