"""Validate the clinic's form submissions against the stored tables.

Each validator returns one row per post: ``seq``, the ``id`` of the target row (null for an insert),
the form fields cast to the target table's column types, and ``errors``, a comma-separated list of all
failed checks that is empty for a valid post. Fields are trimmed and blanks are converted to null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.rules import (
    APPOINTMENT_STATUSES,
    DISMISSED,
    EMPLOYEE_STATUSES,
    IS_ACTIVE,
    SLOT_KEY,
    split_lookups,
)
from reelcare.functions.money import PERCENTAGE_TYPE, PRICE_TYPE
from reelcare.functions.names import NAME_PARTS
from reelcare.functions.parsing import (
    parse_amount,
    parse_date,
    parse_date_time,
    parse_digits,
    parse_id,
)
from reelcare.functions.text import strip
from reelcare.operators.constraints import failed_checks
from reelcare.operators.joins import flag_match, join_derived
from reelcare.sources.posts import extract_form_posts

# Predicates that must be true, listed in the order failures are reported.
EMPLOYEE_CHECKS = {
    "id": "id IS NULL OR id_found",
    "surname": "surname IS NOT NULL",
    "name": "name IS NOT NULL",
    "specialization": "specialization_found",
    "salary": "salary_percentage > 0 AND salary_percentage <= 100",
    "hire_date": "hire_date IS NOT NULL",
    "status": f"status IN {EMPLOYEE_STATUSES}",
    "dismissal_date": f"status IS DISTINCT FROM '{DISMISSED}' OR dismissal_date IS NOT NULL",
    "dismissal_order": "(dismissal_date < hire_date) IS NOT TRUE",
}
APPOINTMENT_CHECKS = {
    "doctor": "doctor_found",
    "id": "id IS NULL OR id_found",
    "patient": "patient_found",
    "service": "service_found",
    "time": "appointment_datetime IS NOT NULL",
    "status": f"status IN {APPOINTMENT_STATUSES}",
}
PROCEDURE_CHECKS = {
    "doctor": "doctor_found",
    "id": "id IS NULL OR id_found",
    "appointment": "linked_appointment IS NULL OR appointment_found",
    "patient": "patient_found",
    "service": "service_found",
    "price": "actual_price IS NOT NULL",
    "time": "completion_date IS NOT NULL",
}
SLOT_TAKEN = "slot_taken"


def parse_employee_posts(posts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Parse ``employee_save`` posts into typed columns. The dismissal date is null unless the employee is dismissed."""
    fields = [
        *NAME_PARTS,
        "specialization_id",
        "salary_percentage",
        "hire_date",
        "dismissal_date",
        "status",
    ]
    parsed = extract_form_posts(
        posts, "employee_save", ["employee_id AS id"], fields, trim=True
    ).withColumns(
        {
            "specialization_id": parse_id(F.col("specialization_id")),
            "salary_percentage": parse_amount(
                F.col("salary_percentage"), PERCENTAGE_TYPE
            ),
            "hire_date": parse_date(F.col("hire_date")),
            "dismissal_date": F.when(
                F.col("status") == DISMISSED, parse_date(F.col("dismissal_date"))
            ),
        }
    )
    specializations = split_lookups(lookups)["specializations"]
    return flag_match(
        parsed, specializations, {"specialization_id": "id"}, "specialization_found"
    )


def parse_dismissal_posts(posts: DataFrame) -> DataFrame:
    """Extract ``employee_dismiss`` posts and parse the dismissal date."""
    form_posts = extract_form_posts(
        posts, "employee_dismiss", ["employee_id AS id"], ["dismissal_date"], trim=True
    )
    return form_posts.withColumn("dismissal_date", parse_date(F.col("dismissal_date")))


def parse_rekey_posts(posts: DataFrame) -> DataFrame:
    """Extract ``employee_rekey`` posts with the requested ``new_id``."""
    return extract_form_posts(
        posts, "employee_rekey", ["employee_id AS id", "new_employee_id AS new_id"]
    )


def parse_delete_posts(posts: DataFrame, record_type: str) -> DataFrame:
    """Extract ``appointment`` or ``procedure`` delete requests with the requesting doctor's id."""
    return extract_form_posts(
        posts, f"{record_type}_delete", [f"{record_type}_id AS id", "employee_id"]
    )


def parse_appointment_posts(
    posts: DataFrame, patients: DataFrame, services: DataFrame
) -> DataFrame:
    """Parse ``appointment_save`` posts into typed columns and flag whether the patient and service exist."""
    fields = ["patient_id", "service_id", "appointment_datetime", "status", "notes"]
    form_posts = extract_form_posts(
        posts,
        "appointment_save",
        ["appointment_id AS id", "employee_id"],
        fields,
        trim=True,
    )
    parsed = form_posts.withColumn(
        "appointment_datetime", parse_date_time(F.col("appointment_datetime"))
    )
    return _with_patient_and_service_flags(parsed, patients, services)


def get_requested_slots(posts: DataFrame) -> DataFrame:
    """Return the doctor and start time requested by each ``appointment_save`` post."""
    start_time = parse_date_time(strip(F.col("fields.appointment_datetime")))
    return posts.filter("form = 'appointment_save'").select(
        "employee_id", start_time.alias("appointment_datetime")
    )


def parse_procedure_posts(
    posts: DataFrame, patients: DataFrame, services: DataFrame
) -> DataFrame:
    """Parse ``procedure_save`` posts into typed columns and flag whether the patient and service exist."""
    fields = [
        "linked_appointment",
        "patient_id",
        "service_id",
        "completion_date",
        "actual_price",
        "notes",
    ]
    parsed = extract_form_posts(
        posts,
        "procedure_save",
        ["procedure_id AS id", "employee_id"],
        fields,
        trim=True,
    ).withColumns(
        {
            "appointment_id": parse_digits(F.col("linked_appointment")),
            "completion_date": parse_date_time(F.col("completion_date")),
            "actual_price": parse_amount(F.col("actual_price"), PRICE_TYPE),
        }
    )
    return _with_patient_and_service_flags(parsed, patients, services)


def check_employee_posts(
    posts: DataFrame, employees: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Validate the ``employee_save`` posts."""
    parsed = parse_employee_posts(posts, lookups)
    return with_errors(
        flag_match(parsed, employees, {"id": "id"}, "id_found"), EMPLOYEE_CHECKS
    )


def check_dismissal_posts(posts: DataFrame, employees: DataFrame) -> DataFrame:
    """Validate the ``employee_dismiss`` posts: require an existing employee and a valid date not before the hire date."""
    checks = {
        "id": "id_found",
        "dismissal_date": "dismissal_date IS NOT NULL",
        "dismissal_order": EMPLOYEE_CHECKS["dismissal_order"],
    }
    hire_dates = employees.selectExpr("id", "hire_date", "true AS id_found")
    return with_errors(
        parse_dismissal_posts(posts).join(hire_dates, "id", "left"), checks
    )


def check_rekey_posts(posts: DataFrame, employees: DataFrame) -> DataFrame:
    """Validate the ``employee_rekey`` posts: require an existing employee and an unused ``new_id``."""
    flagged = flag_match(parse_rekey_posts(posts), employees, {"id": "id"}, "id_found")
    flagged = flag_match(flagged, employees, {"new_id": "id"}, "taken")
    return with_errors(
        flagged,
        {"id": "id_found", "new_id": "new_id IS NOT NULL", "new_id_taken": "NOT taken"},
    )


def check_appointment_posts(
    posts: DataFrame,
    appointments: DataFrame,
    employees: DataFrame,
    patients: DataFrame,
    services: DataFrame,
) -> DataFrame:
    """Validate the ``appointment_save`` posts.

    The ``slot_held`` flag is reported separately from ``errors``. It is true when the posted appointment
    is active and another stored active appointment has the same doctor and start time.
    """
    parsed = _with_doctor_and_id_flags(
        parse_appointment_posts(posts, patients, services), employees, appointments
    )
    existing_bookings = join_derived(
        appointments.filter(IS_ACTIVE), get_requested_slots(posts).distinct(), SLOT_KEY
    )
    occupied_slots = existing_bookings.groupBy(*SLOT_KEY).agg(
        F.min("id").alias("holder"), F.count("*").alias("holders")
    )
    has_conflict = F.expr(f"({IS_ACTIVE} AND holders > int(holder <=> id)) IS TRUE")
    return with_errors(
        join_derived(parsed, occupied_slots, SLOT_KEY, "left").withColumn(
            "slot_held", has_conflict
        ),
        APPOINTMENT_CHECKS,
    )


def check_procedure_posts(
    posts: DataFrame,
    procedures: DataFrame,
    appointments: DataFrame,
    employees: DataFrame,
    patients: DataFrame,
    services: DataFrame,
) -> DataFrame:
    """Validate the ``procedure_save`` posts. A linked appointment must belong to the same doctor."""
    parsed = _with_doctor_and_id_flags(
        parse_procedure_posts(posts, patients, services), employees, procedures
    )
    join_keys = {"appointment_id": "id", "employee_id": "employee_id"}
    return with_errors(
        flag_match(parsed, appointments, join_keys, "appointment_found"),
        PROCEDURE_CHECKS,
    )


def reject_taken_slots(validated_posts: DataFrame) -> DataFrame:
    """Set the ``slot_taken`` error on otherwise valid appointment posts that conflict with a stored booking."""
    return validated_posts.withColumn(
        "errors", F.expr(f"IF(errors = '' AND slot_held, '{SLOT_TAKEN}', errors)")
    )


def select_validation_results(validated_posts: DataFrame) -> DataFrame:
    """Return ``seq``, ``valid`` and ``errors`` for each validated post."""
    return validated_posts.selectExpr("seq", "errors = '' AS valid", "errors")


def with_errors(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Add an ``errors`` column listing the failed checks. A check that evaluates to null counts as failed."""
    return df.withColumn(
        "errors",
        failed_checks({name: f"({check}) IS TRUE" for name, check in checks.items()}),
    )


def _with_patient_and_service_flags(
    form_posts: DataFrame, patients: DataFrame, services: DataFrame
) -> DataFrame:
    parsed = form_posts.withColumns(
        {name: parse_id(F.col(name)) for name in ("patient_id", "service_id")}
    )
    parsed = flag_match(parsed, services, {"service_id": "id"}, "service_found")
    return flag_match(parsed, patients, {"patient_id": "id"}, "patient_found")


def _with_doctor_and_id_flags(
    parsed: DataFrame, employees: DataFrame, target_table: DataFrame
) -> DataFrame:
    parsed = flag_match(parsed, employees, {"employee_id": "id"}, "doctor_found")
    return flag_match(
        parsed, target_table, {"id": "id", "employee_id": "employee_id"}, "id_found"
    )
