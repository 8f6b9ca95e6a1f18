WITH
-- include clinic/checked_appointment_posts
SELECT seq, employee_id, if(errors = '', appointment_datetime, NULL) AS slot,
       CASE WHEN errors <> '' THEN 'invalid'
            WHEN live AND (held OR seq > min(seq) OVER (PARTITION BY errors, live, employee_id, appointment_datetime))
                THEN 'slot_taken'
            ELSE 'accepted' END AS outcome
FROM checked
WHERE appointment_id IS NULL
