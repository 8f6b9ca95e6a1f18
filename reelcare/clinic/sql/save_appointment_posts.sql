WITH
-- include clinic/checked_appointment_posts
,
remaining AS (
    SELECT * FROM checked WHERE errors = ''
    QUALIFY appointment_id IS NULL OR seq = max(seq) OVER (PARTITION BY appointment_id)
),
accepted AS (
    SELECT * FROM remaining WHERE NOT (live AND held)
    QUALIFY NOT live OR seq = min(seq) OVER (PARTITION BY live, employee_id, appointment_datetime)
),
saved AS (
    SELECT coalesce(appointment_id, (SELECT coalesce(max(id), 0) FROM appointments)
                                    + row_number() OVER (PARTITION BY appointment_id ORDER BY seq)) AS id,
           patient_id, employee_id, service_id, appointment_datetime, status, notes,
           if(appointment_id IS NULL, 'inserted', 'updated') AS change
    FROM accepted
)
SELECT * FROM saved UNION ALL SELECT *, 'kept' FROM appointments ANTI JOIN saved USING (id)
