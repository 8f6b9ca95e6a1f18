SELECT date_trunc('month', completion_date)::DATE AS month, count(*) AS row_count,
       count(DISTINCT employee_id) AS doctor_count, coalesce(sum(actual_price), 0)::DECIMAL(28, 2) AS revenue
FROM procedures_completed
GROUP BY ALL
