WITH
-- include clinic/booked_time
SELECT employee_id,
       max(ends) OVER (PARTITION BY employee_id ORDER BY starts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS free_from,
       starts AS free_until
FROM booked
QUALIFY free_from + INTERVAL 15 MINUTE <= free_until AND free_from::DATE = free_until::DATE
