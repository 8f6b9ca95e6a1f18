WITH asked AS (
    SELECT DISTINCT employee_id,
           (SELECT count(*) FROM appointments a WHERE a.employee_id = p.employee_id) AS appointment_count,
           (SELECT count(*) FROM procedures_completed c WHERE c.employee_id = p.employee_id) AS procedure_count
    FROM form_posts p
    WHERE form = 'employee_delete' AND employee_id IS NOT NULL
)
SELECT employee_id,
       CASE WHEN employee_id NOT IN (SELECT id FROM employees) THEN 'unknown'
            WHEN appointment_count + procedure_count > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       appointment_count, procedure_count
FROM asked
