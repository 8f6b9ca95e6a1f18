"""Status values and integrity constraints for the clinic's tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.operators.constraints import TableRules, UniqueKey

PROCEDURES = "procedures_completed"

ACTIVE, DISMISSED = EMPLOYEE_STATUSES = ("active", "dismissed")
PLANNED, DONE, CANCELLED = APPOINTMENT_STATUSES = ("planned", "done", "cancelled")
# An active appointment occupies its doctor's time slot.
ACTIVE_STATUSES = (PLANNED, DONE)
IS_ACTIVE = f"status IN {ACTIVE_STATUSES}"
SLOT_KEY = ("employee_id", "appointment_datetime")

# Both lookups share one source table, with ``kind`` as the discriminator column.
LOOKUP_KINDS = {"specializations": "specialization", "service_categories": "category"}

_VISIT_KEYS = {
    "patient_id": "patients",
    "employee_id": "employees",
    "service_id": "services",
}

RULES = {
    "clinic_lookups": TableRules(
        required=("kind", "name"), unique=UniqueKey("name_repeated", ("kind", "name"))
    ),
    "employees": TableRules(
        required=(
            "surname",
            "name",
            "specialization_id",
            "salary_percentage",
            "hire_date",
            "status",
        ),
        checks={
            "salary_range": "salary_percentage > 0 AND salary_percentage <= 100",
            "status_value": f"status IN {EMPLOYEE_STATUSES}",
            "status_dismissal": f"status = IF(dismissal_date IS NULL, '{ACTIVE}', '{DISMISSED}')",
            "dismissal_order": "dismissal_date >= hire_date",
        },
        foreign_keys={"specialization_id": "specializations"},
    ),
    "services": TableRules(
        required=("name", "category_id", "duration_minutes", "price"),
        checks={"duration_range": "duration_minutes > 0", "price_range": "price > 0"},
        foreign_keys={"category_id": "service_categories"},
        unique=UniqueKey("name_repeated", ("name", "category_id")),
    ),
    "patients": TableRules(required=("surname", "name", "phone", "registration_date")),
    "appointments": TableRules(
        required=(*_VISIT_KEYS, "appointment_datetime", "status"),
        checks={"status_value": f"status IN {APPOINTMENT_STATUSES}"},
        foreign_keys=_VISIT_KEYS,
        unique=UniqueKey("slot_taken", SLOT_KEY, where=IS_ACTIVE),
    ),
    PROCEDURES: TableRules(
        required=(*_VISIT_KEYS, "completion_date", "actual_price"),
        checks={"price_range": "actual_price >= 0"},
        foreign_keys={**_VISIT_KEYS, "appointment_id": "appointments"},
    ),
}


def split_lookups(lookups: DataFrame) -> dict[str, DataFrame]:
    """Split the lookup table into ``specializations`` and ``service_categories``, each with id and name."""
    return {
        table: lookups.filter(F.col("kind") == kind).select("id", "name")
        for table, kind in LOOKUP_KINDS.items()
    }


def derive_appointment_status(has_procedure: Column) -> Column:
    """Return the appointment status, set to done if a procedure was recorded. Cancelled and null are preserved."""
    status = F.col("status")
    return F.when(has_procedure & (status != CANCELLED), DONE).otherwise(status)
