parents AS (
    SELECT kind || '_id' AS column_name, id AS missing_id FROM clinic_lookups
    WHERE kind IN ('specialization', 'category')
    UNION ALL SELECT 'patient_id', id FROM patients
    UNION ALL SELECT 'employee_id', id FROM employees
    UNION ALL SELECT 'service_id', id FROM services
    UNION ALL SELECT 'appointment_id', id FROM appointments
),
children AS (
    SELECT 'employees' AS table_name, id, specialization_id FROM employees
    UNION ALL BY NAME SELECT 'services' AS table_name, id, category_id FROM services
    UNION ALL BY NAME SELECT 'appointments' AS table_name, id, patient_id, employee_id, service_id FROM appointments
    UNION ALL BY NAME SELECT 'procedures_completed' AS table_name, id, patient_id, employee_id, service_id,
              appointment_id
                      FROM procedures_completed
),
dangling_keys AS (
    SELECT *
    FROM (UNPIVOT children ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE missing_id)
    ANTI JOIN parents USING (column_name, missing_id)
)
