SELECT id, afterwards AS status, afterwards IS DISTINCT FROM stored AS changed
FROM (SELECT id, status AS stored,
             if(status <> 'cancelled' AND id IN (SELECT appointment_id FROM procedures_completed), 'done', status)
                 AS afterwards
      FROM appointments)
