WITH
-- include clinic/checked_employee_posts
,
saved AS (
    SELECT coalesce(employee_id, (SELECT coalesce(max(id), 0) FROM employees)
                                 + row_number() OVER (PARTITION BY employee_id ORDER BY seq)) AS id,
           surname, name, patronymic, specialization_id, salary_percentage, hire_date,
           if(status = 'active', NULL, dismissal_date) AS dismissal_date, status,
           if(employee_id IS NULL, 'inserted', 'updated') AS change
    FROM checked
    WHERE errors = ''
    QUALIFY employee_id IS NULL OR seq = max(seq) OVER (PARTITION BY employee_id)
)
SELECT * FROM saved UNION ALL SELECT *, 'kept' FROM employees ANTI JOIN saved USING (id)
