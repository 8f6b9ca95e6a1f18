SELECT e.id AS doctor_id, date_trunc('month', completion_date)::DATE AS month, count(*) AS procedure_count,
       coalesce(sum(actual_price), 0)::DECIMAL(28, 2) AS revenue,
       round(revenue * salary_percentage * 0.01, 2)::DECIMAL(28, 2) AS salary
FROM procedures_completed JOIN employees e ON e.id = employee_id
WHERE completion_date IS NOT NULL
GROUP BY e.id, month, salary_percentage
