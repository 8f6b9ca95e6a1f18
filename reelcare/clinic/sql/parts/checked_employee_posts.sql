-- include clinic/typed_posts
,
checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees) THEN 'id' END,
        CASE WHEN surname IS NULL THEN 'surname' END,
        CASE WHEN name IS NULL THEN 'name' END,
        if(specialization_id IN (SELECT id FROM clinic_lookups WHERE kind = 'specialization'), NULL, 'specialization'),
        if(salary_percentage > 0 AND salary_percentage <= 100, NULL, 'salary'),
        CASE WHEN hire_date IS NULL THEN 'hire_date' END,
        if(status IN ('active', 'dismissed'), NULL, 'status'),
        CASE WHEN status = 'dismissed' AND dismissal_date IS NULL THEN 'dismissal_date' END,
        CASE WHEN status = 'dismissed' AND dismissal_date < hire_date THEN 'dismissal_order' END) AS errors
    FROM posts
    WHERE form = 'employee_save'
)
