WITH
-- include clinic/loaded_rows
, charged AS (
    SELECT date_trunc('month', completion_date)::DATE AS month, employee_id, coalesce(actual_price, 0) AS price,
           id IN (SELECT id FROM work) AS loaded
    FROM procedures_completed
),
paid AS (
    SELECT month, round(sum(price) * salary_percentage * 0.01, 2) AS salary
    FROM charged JOIN employees ON id = employee_id WHERE loaded GROUP BY month, id, salary_percentage
)
SELECT month, count(*) AS exported_count, sum(price) AS exported_revenue,
       count(*) FILTER (NOT loaded) AS rejected_count, sum(if(loaded, 0, price)) AS rejected_revenue,
       count(*) FILTER (loaded) AS loaded_count, sum(if(loaded, price, 0)) AS loaded_revenue,
       (SELECT count(*) FROM paid WHERE paid.month = charged.month) AS doctor_count,
       (SELECT coalesce(sum(salary), 0) FROM paid WHERE paid.month = charged.month) AS salaries
FROM charged GROUP BY month
