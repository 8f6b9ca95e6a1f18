WITH
-- include clinic/checked_procedure_posts
,
saved AS (
    SELECT coalesce(procedure_id, (SELECT coalesce(max(id), 0) FROM procedures_completed)
                                  + row_number() OVER (PARTITION BY procedure_id ORDER BY seq)) AS id,
           link AS appointment_id, employee_id, service_id, patient_id, completion_date, actual_price, notes,
           if(procedure_id IS NULL, 'inserted', 'updated') AS change
    FROM checked
    WHERE errors = ''
    QUALIFY procedure_id IS NULL OR seq = max(seq) OVER (PARTITION BY procedure_id)
),
merged AS (SELECT * FROM saved UNION ALL SELECT *, 'kept' FROM procedures_completed ANTI JOIN saved USING (id))
SELECT merged.*,
       if(a.status <> 'cancelled' AND a.id IN (SELECT appointment_id FROM saved WHERE change = 'inserted'), 'done',
           a.status)
           AS appointment_status
FROM merged LEFT JOIN appointments a ON a.id = merged.appointment_id
