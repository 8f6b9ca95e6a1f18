WITH
-- include clinic/booked_time
SELECT a.id AS id1, b.id AS id2, employee_id, greatest(a.starts, b.starts) AS overlap_start,
       least(a.ends, b.ends) AS overlap_end
FROM booked a JOIN booked b USING (employee_id)
WHERE a.id < b.id AND a.starts < b.ends AND b.starts < a.ends
