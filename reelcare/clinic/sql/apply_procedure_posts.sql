WITH runs (run_no) AS (VALUES (1)),
run_of AS (SELECT DISTINCT seq, 1 AS run_no FROM form_posts),
-- include clinic/procedure_runs
FROM run_figures
