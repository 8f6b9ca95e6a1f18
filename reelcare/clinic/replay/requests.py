"""Parse the clinic's form posts into one typed DataFrame and run the order-independent validations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic import forms
from reelcare.clinic.rules import PROCEDURES
from reelcare.operators.joins import union_with_label, union_all
from reelcare.operators.numbering import number_within, running_aggregate
from reelcare.plans.scratch import materialize
from reelcare.sources.posts import extract_form_posts

STAFF_FORMS = ("employee_save", "employee_dismiss", "employee_delete", "employee_rekey")
VISIT_FORMS = (
    "appointment_save",
    "appointment_delete",
    "procedure_save",
    "procedure_delete",
)
SAVE_FORMS = ("employee_save", "appointment_save", "procedure_save")


def get_last_used_ids(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the maximum id stored as a primary or foreign key for each save form's table (at least 0)."""
    appointments = tables["appointments"]
    procedures = tables[PROCEDURES]
    doctor_ids = (
        df.selectExpr("employee_id AS id") for df in (appointments, procedures)
    )
    ids_by_form = {
        "employee_save": union_all([tables["employees"].select("id"), *doctor_ids]),
        "appointment_save": appointments.select("id").union(
            procedures.select("appointment_id")
        ),
        "procedure_save": procedures.select("id"),
    }
    return get_max_id_by_form(union_with_label(ids_by_form, "form"))


def get_max_id_by_form(ids: DataFrame) -> dict[str, int]:
    """Return the maximum ``id`` for each save ``form`` (at least 0)."""
    max_id_exprs = (
        f"greatest(max(id) FILTER (WHERE form = '{form}'), 0) AS {form}"
        for form in SAVE_FORMS
    )
    return ids.selectExpr(*max_id_exprs).first().asDict()


def get_claimed_ids(requests: DataFrame) -> DataFrame:
    """Return each ``id`` allocated to an insert or requested by an id change, with its table's save ``form``."""
    claims = requests.filter("is_insert OR form = 'employee_rekey' AND id IS NOT NULL")
    return claims.selectExpr(
        "IF(is_insert, form, 'employee_save') AS form",
        "IF(is_insert, id, new_id) AS id",
    )


def prepare_requests(
    posts: DataFrame, tables: Mapping[str, DataFrame], last_ids: Mapping[str, int]
) -> DataFrame:
    """Return one row per post: seq, form, the doctor's ``employee_id``, the record ``id``, its fields and ``errors``.

    Every well-formed insert is flagged ``is_insert`` and, as with a database sequence, is allocated the next id
    above all stored ids and all ids allocated to or requested by earlier posts. A rejected post leaves a gap, so
    ids depend on neither replay results nor later posts. Inserts are rejected once the 64-bit ids are exhausted.
    """
    parsed = materialize(
        _parse_and_validate_posts(posts, tables).withColumn(
            "is_insert", F.expr("id IS NULL AND errors = ''")
        )
    )
    inserts = number_within(parsed.filter("is_insert"), "form", ["seq"], "number")
    last_id = F.coalesce(
        *(F.when(F.col("form") == form, max_id) for form, max_id in last_ids.items())
    )
    claims_higher_id = F.expr(f"errors = '' AND new_id > {last_ids['employee_save']}")
    if not parsed.filter(claims_higher_id).isEmpty():
        staff = parsed.filter(
            claims_higher_id | F.expr("is_insert AND form = 'employee_save'")
        ).select("seq", "new_id")
        staff = running_aggregate(
            staff, ["seq"], F.sum, F.col("new_id").isNull().cast("bigint"), "hired"
        )
        staff = running_aggregate(
            staff, ["seq"], F.max, F.col("new_id") - F.col("hired"), "skipped_to"
        )
        inserts = inserts.join(staff.select("seq", "skipped_to"), "seq", "left")
        last_id = F.greatest(last_id, "skipped_to")
    new_id = F.try_add(last_id, "number")
    errors = F.when(new_id.isNull(), "ids_exhausted").otherwise("")
    inserts = inserts.withColumns(
        {"id": new_id, "is_insert": new_id.isNotNull(), "errors": errors}
    )
    requests = parsed.filter("NOT is_insert").union(inserts.select(parsed.columns))
    return requests.withColumn(
        "employee_id", F.expr(f"IF(form IN {STAFF_FORMS}, id, employee_id)")
    )


def _parse_and_validate_posts(
    posts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    patients = tables["patients"]
    services = tables["services"]
    lookups = tables["clinic_lookups"]
    # Only check that doctor and record ids are provided; ``decide`` checks that they exist during the replay.
    doctor_required = {"doctor": "employee_id IS NOT NULL"}
    id_required = {"id": "id IS NOT NULL"}
    id_optional = {"id": "true"}
    appointment_check = {
        "appointment": "linked_appointment IS NULL OR appointment_id IS NOT NULL"
    }
    by_form = {
        "employee_save": (
            forms.parse_employee_posts(posts, lookups),
            forms.EMPLOYEE_CHECKS | id_optional,
        ),
        "employee_dismiss": (
            forms.parse_dismissal_posts(posts),
            id_required | {"dismissal_date": "dismissal_date IS NOT NULL"},
        ),
        "employee_delete": (
            extract_form_posts(posts, "employee_delete", ["employee_id AS id"]),
            id_required,
        ),
        "employee_rekey": (
            forms.parse_rekey_posts(posts),
            id_required | {"new_id": "new_id IS NOT NULL"},
        ),
        "appointment_save": (
            forms.parse_appointment_posts(posts, patients, services),
            forms.APPOINTMENT_CHECKS | doctor_required | id_optional,
        ),
        "appointment_delete": (
            forms.parse_delete_posts(posts, "appointment"),
            doctor_required | id_required,
        ),
        "procedure_save": (
            forms.parse_procedure_posts(posts, patients, services),
            forms.PROCEDURE_CHECKS | doctor_required | id_optional | appointment_check,
        ),
        "procedure_delete": (
            forms.parse_delete_posts(posts, "procedure"),
            doctor_required | id_required,
        ),
    }
    validated = {
        form: forms.with_errors(parsed, checks)
        for form, (parsed, checks) in by_form.items()
    }
    return union_with_label(validated, "form", fill_missing=True)
