WITH grid AS (
    SELECT id AS doctor_id, unnest(range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month
    FROM employees
),
monthly AS (
    SELECT doctor_id, month, count(id) AS procedure_count, coalesce(sum(actual_price), 0)::DECIMAL(28, 2) AS revenue
    FROM grid LEFT JOIN procedures_completed ON employee_id = doctor_id AND date_trunc('month', completion_date) = month
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (PARTITION BY doctor_id, year(month) ORDER BY month))::DECIMAL(28, 2) AS year_to_date
FROM monthly
