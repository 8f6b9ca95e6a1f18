-- include clinic/typed_posts
,
-- Needs runs (run_no) and run_of (seq, run_no). A row's doctor never changes, so its life follows from the posts alone.
valid_saves AS (
    SELECT run_no, seq, procedure_id AS id, link AS appointment_id, employee_id, service_id, patient_id,
           completion_date, actual_price, notes
    FROM posts p JOIN run_of USING (seq)
    WHERE form = 'procedure_save' AND actual_price IS NOT NULL AND completion_date IS NOT NULL
      AND employee_id IN (SELECT id FROM employees)
      AND patient_id IN (SELECT id FROM patients)
      AND service_id IN (SELECT id FROM services)
      AND (linked_appointment IS NULL
           OR EXISTS (FROM appointments a WHERE a.id = p.link AND a.employee_id = p.employee_id))
),
born AS (
    SELECT 0 AS run_no, 0 AS seq, * FROM procedures_completed
    UNION ALL BY NAME
    SELECT * REPLACE ((SELECT coalesce(max(id), 0) FROM procedures_completed)
                      + row_number() OVER (ORDER BY run_no, seq) AS id)
    FROM valid_saves WHERE id IS NULL
),
lives AS (
    SELECT b.id, b.employee_id, b.run_no AS born_in, min(d.run_no) AS deleted_in
    FROM born b LEFT JOIN (FROM posts JOIN run_of USING (seq) WHERE form = 'procedure_delete') d
        ON d.procedure_id = b.id AND d.employee_id = b.employee_id AND d.run_no >= b.run_no
    GROUP BY ALL
),
written AS (
    FROM born
    UNION ALL BY NAME
    SELECT s.* FROM valid_saves s JOIN lives USING (id, employee_id) WHERE s.run_no > born_in
),
states AS (
    SELECT r.run_no, w.id, date_trunc('month', completion_date)::DATE AS month, actual_price,
           (appointment_id, service_id, patient_id, completion_date, actual_price, notes) AS content
    FROM written w JOIN lives USING (id)
    JOIN (FROM runs UNION SELECT 0) r ON w.run_no <= r.run_no AND (deleted_in IS NULL OR r.run_no < deleted_in)
    QUALIFY row_number() OVER (PARTITION BY r.run_no, w.id ORDER BY w.run_no DESC, seq DESC) = 1
),
compared AS (
    SELECT coalesce(a.run_no, b.run_no + 1) AS run_no, coalesce(a.month, b.month) AS month, a.id, a.actual_price,
           b.id AS earlier_id, a.content IS DISTINCT FROM b.content AS differs
    FROM states a FULL JOIN states b ON a.run_no = b.run_no + 1 AND a.id = b.id AND a.month IS NOT DISTINCT FROM b.month
),
run_figures AS (
    SELECT run_no::INT AS run_no, month,
           count(*) FILTER (earlier_id IS NULL) AS added,
           count(*) FILTER (id IS NULL) AS removed,
           count(*) FILTER (id = earlier_id AND differs) AS changed,
           count(id) AS row_count, coalesce(sum(actual_price), 0)::DECIMAL(28, 2) AS revenue, max(id) AS largest_id,
           (SELECT coalesce(max(id), 0) FROM lives WHERE born_in <= compared.run_no) AS id_mark
    FROM compared SEMI JOIN runs USING (run_no)
    GROUP BY compared.run_no, month
)
