SELECT *
FROM procedures_completed c
WHERE NOT EXISTS (FROM form_posts p
    WHERE form = 'procedure_delete' AND procedure_id = c.id AND p.employee_id = c.employee_id)
