"""Explicit schemas for the input tables. Schema inference is never used."""

_FORM_FIELDS = (
    "surname string, name string, patronymic string, specialization_id string, salary_percentage string, "
    "hire_date string, status string, dismissal_date string, patient_id string, service_id string, "
    "appointment_datetime string, linked_appointment string, completion_date string, actual_price string, "
    "notes string, email string, gender string, occupation string, title string, year string, "
    "genres array<string>, rating string, review_text string"
)

SCHEMAS = {
    "movies": "id bigint, title string, year int, genres string",
    "users": "id bigint, name string, email string, gender string, register_date date, occupation string",
    "ratings": "id bigint, user_id bigint, movie_id bigint, rating double, timestamp bigint",
    "tags": "id bigint, user_id bigint, movie_id bigint, tag string, timestamp bigint",
    "dataset_lines": "line_id bigint, folder string, file_name string, line_no bigint, line string",
    "clinic_lookups": "id bigint, kind string, name string",
    "services": "id bigint, name string, category_id bigint, duration_minutes int, price decimal(18,2)",
    "employees": (
        "id bigint, surname string, name string, patronymic string, specialization_id bigint, "
        "salary_percentage decimal(5,2), hire_date date, dismissal_date date, status string"
    ),
    "patients": (
        "id bigint, surname string, name string, patronymic string, phone string, email string, "
        "birth_date date, registration_date date"
    ),
    "appointments": (
        "id bigint, patient_id bigint, employee_id bigint, service_id bigint, "
        "appointment_datetime timestamp_ntz, status string, notes string"
    ),
    "procedures_completed": (
        "id bigint, appointment_id bigint, employee_id bigint, service_id bigint, patient_id bigint, "
        "completion_date timestamp_ntz, actual_price decimal(18,2), notes string"
    ),
    "form_posts": (
        "seq bigint, posted_at timestamp_ntz, form string, employee_id bigint, appointment_id bigint, "
        f"procedure_id bigint, user_id bigint, movie_id bigint, new_employee_id bigint, fields struct<{_FORM_FIELDS}>"
    ),
}

# User columns that move into lookup tables in the normalised schema.
USER_LOOKUPS = {"gender": "genders", "occupation": "occupations"}
