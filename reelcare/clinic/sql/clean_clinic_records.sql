WITH stored AS (
    SELECT 'employees' AS table_name, id,
           MAP {'surname': surname, 'name': name, 'patronymic': patronymic, 'status': status,
                'hire_date': hire_date::VARCHAR, 'dismissal_date': dismissal_date::VARCHAR} AS cells
    FROM employees
    UNION ALL
    SELECT 'patients', id, MAP {'surname': surname, 'name': name, 'patronymic': patronymic, 'phone': phone,
                                'email': email, 'registration_date': registration_date::VARCHAR}
    FROM patients
    UNION ALL SELECT 'appointments', id, MAP {'status': status, 'notes': notes} FROM appointments
    UNION ALL SELECT 'procedures_completed', id, MAP {'notes': notes, 'completion_date': completion_date::VARCHAR}
              FROM procedures_completed
),
cleaned AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks,
           CASE WHEN column_name = 'status' THEN if(table_name = 'employees', 'active', 'planned')
                WHEN column_name IN ('hire_date', 'registration_date') THEN '2026-01-01'
                WHEN column_name = 'completion_date' THEN '2026-01-01 00:00:00' END AS fallback,
           if(column_name = 'dismissal_date' AND coalesce(trim(cells['status'], blanks), '') IN ('', 'active'), NULL,
              coalesce(nullif(trim(cells[column_name], blanks), ''), fallback)) AS new_value
    FROM (SELECT *, unnest(map_keys(cells)) AS column_name FROM stored)
)
SELECT table_name, id, column_name, new_value FROM cleaned WHERE new_value IS DISTINCT FROM cells[column_name]
