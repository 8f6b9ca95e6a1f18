-- The ids that pass every rule when the exports are loaded parents first.
lookups AS (SELECT min(id) AS id, kind FROM clinic_lookups WHERE name IS NOT NULL GROUP BY kind, name),
staff AS (
    SELECT id FROM employees
    WHERE surname IS NOT NULL AND name IS NOT NULL AND hire_date IS NOT NULL
      AND specialization_id IN (SELECT id FROM lookups WHERE kind = 'specialization')
      AND salary_percentage BETWEEN 0.01 AND 100
      AND CASE status WHEN 'active' THEN dismissal_date IS NULL WHEN 'dismissed' THEN dismissal_date >= hire_date END
),
offers AS (
    SELECT min(id) AS id FROM services
    WHERE name IS NOT NULL AND duration_minutes > 0 AND price > 0
      AND category_id IN (SELECT id FROM lookups WHERE kind = 'category')
    GROUP BY name, category_id
),
cards AS (
    SELECT id FROM patients
    WHERE surname IS NOT NULL AND name IS NOT NULL AND phone IS NOT NULL AND registration_date IS NOT NULL
),
bookings AS (
    SELECT id, status FROM appointments
    WHERE patient_id IN (FROM cards) AND employee_id IN (FROM staff) AND service_id IN (FROM offers)
      AND appointment_datetime IS NOT NULL AND status IN ('planned', 'done', 'cancelled')
    QUALIFY status = 'cancelled'
        OR id = min(id) OVER (PARTITION BY status = 'cancelled', employee_id, appointment_datetime)
),
work AS (
    SELECT id, appointment_id FROM procedures_completed
    WHERE patient_id IN (FROM cards) AND employee_id IN (FROM staff) AND service_id IN (FROM offers)
      AND (appointment_id IS NULL OR appointment_id IN (SELECT id FROM bookings))
      AND completion_date IS NOT NULL AND actual_price >= 0
)
