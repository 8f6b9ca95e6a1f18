WITH latest AS (
    SELECT employee_id, max(seq) AS seq, arg_max(new_employee_id, seq) AS new_id
    FROM form_posts
    WHERE form = 'employee_rekey' AND employee_id IN (SELECT id FROM employees)
      AND new_employee_id NOT IN (SELECT id FROM employees)
    GROUP BY employee_id
),
granted AS (SELECT arg_min(employee_id, seq) AS employee_id, new_id FROM latest GROUP BY new_id)
SELECT table_name, id, coalesce(new_id, employee_id) AS employee_id
FROM (SELECT 'employees' AS table_name, id, id AS employee_id FROM employees
      UNION ALL SELECT 'appointments', id, employee_id FROM appointments
      UNION ALL SELECT 'procedures_completed', id, employee_id FROM procedures_completed)
LEFT JOIN granted USING (employee_id)
