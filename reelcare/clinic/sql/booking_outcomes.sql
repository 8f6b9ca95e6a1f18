WITH bookings AS (
    SELECT specialization_id, date_trunc('month', appointment_datetime)::DATE AS month,
           CASE WHEN a.status = 'cancelled' THEN 'cancelled'
                WHEN a.status = 'done' OR a.id IN (SELECT appointment_id FROM procedures_completed) THEN 'served'
                WHEN appointment_datetime < '2026-01-01' THEN 'missed' ELSE 'upcoming' END AS outcome
    FROM appointments a JOIN employees e ON e.id = employee_id
    WHERE appointment_datetime IS NOT NULL
)
SELECT specialization_id, month, count(*) AS booked, count(*) FILTER (outcome = 'cancelled') AS cancelled,
       count(*) FILTER (outcome = 'served') AS served, count(*) FILTER (outcome = 'missed') AS missed,
       count(*) FILTER (outcome = 'upcoming') AS upcoming
FROM bookings
GROUP BY ALL
