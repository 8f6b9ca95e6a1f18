-- Each post once, with its fields trimmed and converted; what is blank or malformed is null.
sent AS (
    SELECT seq, form, employee_id, appointment_id, procedure_id,
           nullif(trim(COLUMNS(* EXCLUDE (seq, form, employee_id, appointment_id, procedure_id, genres)),
                       ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')
    FROM (SELECT DISTINCT seq, form, employee_id, appointment_id, procedure_id, fields.* FROM form_posts)
),
converted AS (
    SELECT *,
           [if(try_cast(t AS BIGINT)::VARCHAR = t, try_cast(t AS BIGINT), NULL)
            FOR t IN [specialization_id, patient_id, service_id]] AS ids,
           [if(regexp_full_match(t, '\d{4}-\d\d-\d\d') AND t >= '0001', try_cast(t AS DATE), NULL)
            FOR t IN [hire_date, dismissal_date]] AS dates,
           [if(regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:[0-5]\d)?') AND t >= '0001',
               try_cast(t AS TIMESTAMP), NULL)
            FOR t IN [appointment_datetime, completion_date]] AS times,
           [if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(t AS DOUBLE) >= 0,
               if(try_cast(t AS DOUBLE) < 0.001, 0, try_cast(t AS DECIMAL(38, 2))), NULL)
            FOR t IN [salary_percentage, actual_price]] AS amounts
    FROM sent
),
posts AS (
    SELECT seq, form, employee_id, appointment_id, procedure_id, surname, name, patronymic, status, notes,
           linked_appointment, ids[1] AS specialization_id, ids[2] AS patient_id, ids[3] AS service_id,
           dates[1] AS hire_date, dates[2] AS dismissal_date, times[1] AS appointment_datetime,
           times[2] AS completion_date, try_cast(amounts[1] AS DECIMAL(5, 2)) AS salary_percentage,
           try_cast(amounts[2] AS DECIMAL(18, 2)) AS actual_price,
           if(regexp_full_match(linked_appointment, '\d+'), try_cast(linked_appointment AS BIGINT), NULL) AS link
    FROM converted
)
