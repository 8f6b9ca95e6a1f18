-- The time that each live booking occupies.
booked AS (
    SELECT a.id, employee_id, appointment_datetime AS starts,
           appointment_datetime + to_minutes(duration_minutes) AS ends
    FROM appointments a JOIN services s ON s.id = service_id
    WHERE status IN ('planned', 'done') AND employee_id IS NOT NULL AND starts IS NOT NULL AND duration_minutes > 0
)
