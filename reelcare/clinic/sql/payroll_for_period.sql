SELECT e.id AS doctor_id, count(c.id) AS procedure_count, coalesce(sum(actual_price), 0)::DECIMAL(28, 2) AS revenue,
       round(revenue * salary_percentage * 0.01, 2)::DECIMAL(28, 2) AS salary
FROM employees e
LEFT JOIN (SELECT * FROM procedures_completed WHERE completion_date::DATE BETWEEN '2025-01-01' AND '2025-06-30') c
       ON employee_id = e.id
GROUP BY e.id, salary_percentage
