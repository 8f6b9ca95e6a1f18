-- Doctors and patients with their full names.
doctors AS (SELECT *, concat_ws(' ', surname, name, nullif(trim(patronymic, ' '), '')) AS full_name FROM employees),
visitors AS (SELECT *, concat_ws(' ', surname, name, nullif(trim(patronymic, ' '), '')) AS full_name FROM patients)
