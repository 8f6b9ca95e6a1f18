WITH
-- include clinic/people
SELECT d.id, row_number() OVER (ORDER BY surname NULLS FIRST, d.name NULLS FIRST, patronymic NULLS FIRST, d.id)
    AS row_no,
       full_name, l.name AS specialization_name, status
FROM doctors d JOIN clinic_lookups l ON l.id = specialization_id AND kind = 'specialization'
