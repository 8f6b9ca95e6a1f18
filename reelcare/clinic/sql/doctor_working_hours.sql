WITH
-- include clinic/booked_time
, parts AS (
    SELECT employee_id, midnight::DATE AS work_date,
           greatest(starts, midnight) AS part_from, least(ends, midnight + INTERVAL 1 DAY) AS part_until
    FROM (SELECT *, unnest(range(starts::DATE::TIMESTAMP, ends, INTERVAL 1 DAY)) AS midnight FROM booked)
),
moments AS (
    SELECT employee_id, work_date, unnest([part_from, part_until]) AS moment, unnest([1, -1]) AS step FROM parts
),
swept AS (
    SELECT *, sum(step) OVER so_far AS running, epoch_us(lead(moment) OVER so_far) - epoch_us(moment) AS micros
    FROM moments WINDOW so_far AS (PARTITION BY employee_id, work_date ORDER BY moment)
)
SELECT employee_id, work_date, min(moment) AS work_from, max(moment) AS work_until, count(*) // 2 AS booking_count,
       sum(micros) FILTER (running > 0) / 60000000 AS busy_minutes
FROM swept GROUP BY employee_id, work_date
