WITH keyed AS (
    SELECT 'users' AS table_name, id, email AS a, '' AS b FROM users
    UNION ALL SELECT 'services', id, name, category_id::VARCHAR FROM services
    UNION ALL SELECT 'clinic_lookups', id, kind, name FROM clinic_lookups
)
SELECT table_name, id, min(id) OVER same_key AS first_id, count(*) OVER same_key AS group_size
FROM keyed
WHERE a IS NOT NULL AND b IS NOT NULL
WINDOW same_key AS (PARTITION BY table_name, a, b)
QUALIFY group_size > 1
