WITH posts AS (SELECT DISTINCT seq, form, employee_id, appointment_id, procedure_id FROM form_posts),
opened AS (
    SELECT form, seq, MAP {
        'surname': surname, 'name': name, 'patronymic': patronymic, 'specialization_id': specialization_id::VARCHAR,
        'salary_percentage': salary_percentage::VARCHAR, 'hire_date': hire_date::VARCHAR,
        'dismissal_date': dismissal_date::VARCHAR, 'status': status} AS shown
    FROM posts JOIN employees ON id = employee_id AND form = 'employee_save'
    UNION ALL
    SELECT form, seq, MAP {
        'patient_id': patient_id::VARCHAR, 'service_id': service_id::VARCHAR, 'status': status, 'notes': notes,
        'appointment_datetime': strftime(appointment_datetime, '%Y-%m-%dT%H:%M')}
    FROM posts JOIN appointments USING (employee_id)
    WHERE id = appointment_id AND form = 'appointment_save'
    UNION ALL
    SELECT form, seq, MAP {
        'patient_id': patient_id::VARCHAR, 'service_id': service_id::VARCHAR, 'notes': notes,
        'linked_appointment': c.appointment_id::VARCHAR, 'actual_price': actual_price::VARCHAR,
        'completion_date': strftime(completion_date, '%Y-%m-%dT%H:%M')}
    FROM posts JOIN procedures_completed c USING (employee_id)
    WHERE id = procedure_id AND form = 'procedure_save'
)
SELECT form, seq, entry.key AS field, coalesce(entry.value, '') AS value
FROM (SELECT *, unnest(map_entries(shown)) AS entry FROM opened)
