WITH runs (run_no) AS (VALUES (1), (2), (3)),
run_of AS (
    SELECT DISTINCT seq, 1 + (posted_at >= '2026-01-11')::INT + (posted_at >= '2026-01-21')::INT AS run_no
    FROM form_posts
),
-- include clinic/procedure_runs
FROM run_figures
