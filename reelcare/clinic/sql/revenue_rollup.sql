WITH work AS (
    SELECT l.id AS category_id, l.name AS category_name, date_trunc('month', completion_date)::DATE AS month,
           actual_price
    FROM procedures_completed
    LEFT JOIN services s ON s.id = service_id
    LEFT JOIN clinic_lookups l ON l.id = s.category_id AND kind = 'category'
)
SELECT CASE grouping(category_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category_id, month, category_name, count(*) AS cnt, coalesce(sum(actual_price), 0)::DECIMAL(28, 2) AS revenue
FROM work
GROUP BY GROUPING SETS ((category_id, category_name, month), (category_id, category_name), ())
