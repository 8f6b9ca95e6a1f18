SELECT specialization_id, month,
       count(*) FILTER (date_trunc('month', hire_date) = month) AS hired,
       count(*) FILTER (date_trunc('month', dismissal_date) = month) AS dismissed,
       count(*) FILTER (hire_date <= last_day(month) AND (dismissal_date IS NULL OR dismissal_date > last_day(month)))
           AS headcount
FROM (SELECT *, unnest(range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month FROM employees)
WHERE hire_date IS NOT NULL AND (dismissal_date IS NULL OR dismissal_date >= hire_date)
GROUP BY ALL
