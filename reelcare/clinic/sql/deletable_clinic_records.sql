WITH counted (table_name, id, appointment_count, procedure_count, employee_count, service_count) AS (
    SELECT 'patients', id, (SELECT count(*) FROM appointments WHERE patient_id = p.id),
           (SELECT count(*) FROM procedures_completed WHERE patient_id = p.id), 0, 0
    FROM patients p
    UNION ALL
    SELECT 'services', id, (SELECT count(*) FROM appointments WHERE service_id = s.id),
           (SELECT count(*) FROM procedures_completed WHERE service_id = s.id), 0, 0
    FROM services s
    UNION ALL
    SELECT 'specializations', id, 0, 0, (SELECT count(*) FROM employees WHERE specialization_id = l.id), 0
    FROM clinic_lookups l WHERE kind = 'specialization'
    UNION ALL
    SELECT 'service_categories', id, 0, 0, 0, (SELECT count(*) FROM services WHERE category_id = l.id)
    FROM clinic_lookups l WHERE kind = 'category'
)
SELECT *, appointment_count + procedure_count + employee_count + service_count = 0 AS deletable FROM counted
