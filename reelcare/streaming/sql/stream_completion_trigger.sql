SELECT a.id, if(count(c.id) > 0 AND status <> 'cancelled', 'done', status) AS status, count(c.id) AS procedure_count
FROM appointments a LEFT JOIN procedures_completed c ON appointment_id = a.id
GROUP BY a.id, a.status
