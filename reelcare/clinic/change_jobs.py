"""Jobs that each apply one type of form submission to the clinic's tables.

Each job reads the posts not yet processed by the store at ``output``, and publishes the changed tables
together with the quarantined posts. Jobs that share an ``output`` see each other's changes. The first write
to a table buckets it by id; later writes rewrite only the affected buckets.

Inserts are assigned ids after the current maximum, which may reuse the id of a deleted row. With ``fresh_ids``
they are assigned ids after the table's high-water mark, the largest id it has ever held.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.clinic import forms
from reelcare.clinic.decisions import (
    resolve_updates,
    resolve_slot_conflicts,
    resolve_new_id_conflicts,
)
from reelcare.clinic.records import BucketedRecordTable, prepare_served_updates
from reelcare.clinic.rules import DISMISSED, PROCEDURES
from reelcare.operators.changes import (
    clear_links,
    match_requests,
    rekey_rows,
    restrict_deletes,
    update_rows,
)
from reelcare.operators.joins import semi_join_parent, union_with_label
from reelcare.sources.posts import PostBatch, extract_form_posts


def save_employee_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fresh_ids: bool = False,
) -> DataFrame:
    """Upsert valid employee posts and return all employees with their change status."""
    batch = PostBatch(spark, data_dir, output, "employee_save")
    employees = BucketedRecordTable(batch.store, "employees")
    reference_tables = batch.store.read_all("employees", "clinic_lookups")
    decision = resolve_updates(
        forms.check_employee_posts(batch.posts, *reference_tables)
    )
    upserts = employees.numbered(decision.accepted, fresh_ids)
    batch.commit(employees.upsert(upserts), decision.rejected)
    return employees.with_changes(upserts)


def save_appointment_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fresh_ids: bool = False,
) -> DataFrame:
    """Upsert valid appointment posts, rejecting any that would double-book a doctor."""
    batch = PostBatch(spark, data_dir, output, "appointment_save")
    appointments = BucketedRecordTable(batch.store, "appointments")
    reference_tables = batch.store.read_all(
        "appointments", "employees", "patients", "services"
    )
    decision = resolve_slot_conflicts(
        forms.check_appointment_posts(batch.posts, *reference_tables)
    )
    upserts = appointments.numbered(decision.accepted, fresh_ids)
    batch.commit(appointments.upsert(upserts), decision.rejected)
    return appointments.with_changes(upserts)


def save_procedure_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fresh_ids: bool = False,
) -> DataFrame:
    """Upsert valid procedure posts and mark appointments linked to new procedures as done."""
    batch = PostBatch(spark, data_dir, output, "procedure_save")
    store = batch.store
    procedures = BucketedRecordTable(batch.store, PROCEDURES)
    reference_tables = store.read_all(
        PROCEDURES, "appointments", "employees", "patients", "services"
    )
    decision = resolve_updates(
        forms.check_procedure_posts(batch.posts, *reference_tables)
    )
    upserts = procedures.numbered(decision.accepted, fresh_ids)
    batch.commit(
        {**procedures.upsert(upserts), **prepare_served_updates(store, upserts)},
        decision.rejected,
    )
    merged = procedures.with_changes(upserts)
    statuses = store.read("appointments").selectExpr(
        "id AS appointment_id", "status AS appointment_status"
    )
    return merged.join(statuses, "appointment_id", "left").select(
        *merged.columns, "appointment_status"
    )


def dismiss_employees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Soft-delete employees by setting status and dismissal date together, retaining their rows and history."""
    batch = PostBatch(spark, data_dir, output, "employee_dismiss")
    employees = BucketedRecordTable(batch.store, "employees")
    decision = resolve_updates(
        forms.check_dismissal_posts(batch.posts, employees.read())
    )
    updates = decision.accepted.select(
        "id", F.lit(DISMISSED).alias("status"), "dismissal_date"
    )
    batch.commit(
        employees.rewrite(updates, partial(update_rows, updates=updates)),
        decision.rejected,
    )
    applied = decision.accepted.selectExpr("id", "seq AS applied_seq")
    return employees.read().select(updates.columns).join(applied, "id", "left")


def delete_procedures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete procedures when requested by the owning doctor, and return the remaining procedures."""
    batch = PostBatch(spark, data_dir, output, "procedure_delete")
    procedures = BucketedRecordTable(batch.store, PROCEDURES)
    keys, unmatched = match_requests(
        procedures.read(),
        forms.parse_delete_posts(batch.posts, "procedure"),
        ["employee_id"],
    )
    batch.commit(procedures.delete(keys), unmatched, marks=procedures.marks_after(keys))
    return procedures.read()


def delete_appointments_set_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete appointments when requested by the owning doctor, and unlink their procedures (ON DELETE SET NULL)."""
    batch = PostBatch(spark, data_dir, output, "appointment_delete")
    appointments = BucketedRecordTable(batch.store, "appointments")
    procedures = BucketedRecordTable(batch.store, PROCEDURES)
    requests = forms.parse_delete_posts(batch.posts, "appointment")
    keys, unmatched = match_requests(
        appointments.read(), requests, owner=["employee_id"]
    )
    linked_procedures = semi_join_parent(procedures.read(), "appointment_id", keys)
    procedure_changes = procedures.rewrite(
        linked_procedures, partial(clear_links, keys=keys, column="appointment_id")
    )
    batch.commit(
        {**appointments.delete(keys), **procedure_changes},
        unmatched,
        marks=appointments.marks_after(keys),
    )
    appointment_ids_by_table = {
        "appointments": appointments.read().selectExpr("id", "id AS appointment_id"),
        PROCEDURES: procedures.read().select("id", "appointment_id"),
    }
    return union_with_label(appointment_ids_by_table, "table_name")


def delete_employees_restrict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete requested doctors with no appointments or procedures (ON DELETE RESTRICT), and return each outcome."""
    batch = PostBatch(spark, data_dir, output, "employee_delete")
    employees = BucketedRecordTable(batch.store, "employees")
    requests = extract_form_posts(batch.posts, "employee_delete", ["employee_id AS id"])
    child_tables = {
        "appointment_count": batch.store.read("appointments"),
        "procedure_count": batch.store.read(PROCEDURES),
    }
    result = restrict_deletes(employees.read(), requests, child_tables, "employee_id")
    batch.commit(
        employees.delete(result.keys),
        result.rejected,
        marks=employees.marks_after(result.keys),
    )
    return result.outcomes.withColumnRenamed("id", "employee_id")


def rekey_employees_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update doctor ids, cascading to appointments and procedures, and return each row's resulting doctor id."""
    batch = PostBatch(spark, data_dir, output, "employee_rekey")
    employees, *child_tables = (
        BucketedRecordTable(batch.store, name)
        for name in ("employees", "appointments", PROCEDURES)
    )
    id_mapping, rejected = resolve_new_id_conflicts(
        forms.check_rekey_posts(batch.posts, employees.read())
    )
    rekeyed_employees = rekey_rows(
        employees.read().selectExpr("id", "id AS employee_id"),
        id_mapping,
        "employee_id",
    )
    changes = employees.rewrite(
        id_mapping.select("id").union(id_mapping.select("new_id")),
        partial(rekey_rows, mapping=id_mapping),
    )
    for table in child_tables:
        affected_rows = semi_join_parent(table.read(), "employee_id", id_mapping)
        changes |= table.rewrite(
            affected_rows, partial(rekey_rows, mapping=id_mapping, column="employee_id")
        )
    batch.commit(changes, rejected, marks=employees.marks_after(id_mapping))
    employee_ids_by_table = {
        table.name: table.read().select("id", "employee_id") for table in child_tables
    }
    return union_with_label(
        {"employees": rekeyed_employees, **employee_ids_by_table}, "table_name"
    )
