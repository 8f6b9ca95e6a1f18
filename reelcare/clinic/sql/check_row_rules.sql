WITH judged AS (
    SELECT 'clinic_lookups' AS table_name, id, MAP {'name_null': name IS NULL} AS broken FROM clinic_lookups
    UNION ALL
    SELECT 'employees', id, MAP {
        'surname_null': surname IS NULL, 'name_null': name IS NULL, 'specialization_id_null': specialization_id IS NULL,
        'salary_percentage_null': salary_percentage IS NULL, 'hire_date_null': hire_date IS NULL,
        'status_null': status IS NULL, 'salary_range': salary_percentage <= 0 OR salary_percentage > 100,
        'status_value': status NOT IN ('active', 'dismissed'),
        'status_dismissal': status IS NOT NULL AND NOT (status = 'active' AND dismissal_date IS NULL)
                            AND NOT (status = 'dismissed' AND dismissal_date IS NOT NULL),
        'dismissal_order': dismissal_date < hire_date}
    FROM employees
    UNION ALL
    SELECT 'services', id, MAP {
        'name_null': name IS NULL, 'category_id_null': category_id IS NULL,
        'duration_minutes_null': duration_minutes IS NULL, 'price_null': price IS NULL,
        'duration_range': duration_minutes <= 0, 'price_range': price <= 0}
    FROM services
    UNION ALL
    SELECT 'patients', id, MAP {
        'surname_null': surname IS NULL, 'name_null': name IS NULL, 'phone_null': phone IS NULL,
        'registration_date_null': registration_date IS NULL}
    FROM patients
    UNION ALL
    SELECT 'appointments', id, MAP {
        'patient_id_null': patient_id IS NULL, 'employee_id_null': employee_id IS NULL,
        'service_id_null': service_id IS NULL, 'appointment_datetime_null': appointment_datetime IS NULL,
        'status_null': status IS NULL, 'status_value': status NOT IN ('planned', 'done', 'cancelled')}
    FROM appointments
    UNION ALL
    SELECT 'procedures_completed', id, MAP {
        'patient_id_null': patient_id IS NULL, 'employee_id_null': employee_id IS NULL,
        'service_id_null': service_id IS NULL, 'completion_date_null': completion_date IS NULL,
        'actual_price_null': actual_price IS NULL, 'price_range': actual_price < 0}
    FROM procedures_completed
)
SELECT table_name, id, entry.key AS rule FROM (SELECT *, unnest(map_entries(broken)) AS entry FROM judged)
WHERE entry.value
