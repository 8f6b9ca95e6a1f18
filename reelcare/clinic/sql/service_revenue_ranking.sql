SELECT *, rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS revenue_rank
FROM (SELECT s.id AS service_id, category_id, count(actual_price) AS procedure_count,
             coalesce(sum(actual_price), 0)::DECIMAL(28, 2) AS revenue,
             (procedure_count * price - revenue)::DECIMAL(28, 2) AS discount,
             count(*) FILTER (actual_price < price) AS discounted_count
      FROM services s LEFT JOIN procedures_completed c ON c.service_id = s.id
      GROUP BY s.id, category_id, price)
