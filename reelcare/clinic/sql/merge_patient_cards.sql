WITH cards AS (
    SELECT id, trim(surname, ' ') AS family, trim(name, ' ') AS given, trim(coalesce(patronymic, ''), ' ') AS middle,
           birth_date, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM patients
),
survivors AS (
    SELECT id AS patient_id, min(id) OVER (PARTITION BY family, given, middle, birth_date, digits) AS survivor
    FROM cards WHERE family <> '' AND given <> '' AND digits <> '' AND birth_date IS NOT NULL
),
links AS (
    SELECT 'patients' AS table_name, id, id AS patient_id FROM patients
    UNION ALL SELECT 'appointments', id, patient_id FROM appointments
    UNION ALL SELECT 'procedures_completed', id, patient_id FROM procedures_completed
)
SELECT table_name, id, coalesce(survivor, links.patient_id) AS patient_id,
       coalesce(survivor <> links.patient_id, false) AS changed
FROM links LEFT JOIN survivors USING (patient_id)
