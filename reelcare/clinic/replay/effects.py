"""Merge a sequence of accepted requests into the stored tables.

Only the latest request of each type for a row affects the result, so no ordered replay is needed here.
Changes are applied using the doctors' original ids, and those ids are remapped last.
"""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.integrity import mark_served
from reelcare.clinic.records import BucketedRecordTable
from reelcare.clinic.replay.requests import STAFF_FORMS
from reelcare.clinic.rules import DISMISSED, PROCEDURES
from reelcare.operators.changes import clear_links, delete_rows, rekey_rows, update_rows
from reelcare.operators.joins import semi_join_parent, union_all
from reelcare.operators.numbering import first_per_group
from reelcare.plans.parallel import run_concurrently
from reelcare.plans.scratch import materialize
from reelcare.sources.store import Output, Store


def apply_requests(accepted: DataFrame, store: Store) -> dict[str, Output]:
    """Build the outputs to commit for all partitions that the accepted requests affect, directly or by cascade."""
    accepted = accepted.withColumns(
        {
            "employee_id": F.col("doctor"),
            "id": F.expr("IF(startswith(form, 'employee'), doctor, id)"),
        }
    )
    id_mapping = materialize(
        _get_latest_requests(_filter_by_form(accepted, "employee_rekey")).select(
            "id", "new_id"
        )
    )
    outputs = run_concurrently(
        store.spark,
        lambda: _apply_employee_changes(
            BucketedRecordTable(store, "employees"), accepted, id_mapping
        ),
        lambda: _apply_appointment_changes(
            BucketedRecordTable(store, "appointments"), accepted, id_mapping
        ),
        lambda: _apply_procedure_changes(
            BucketedRecordTable(store, PROCEDURES), accepted, id_mapping
        ),
    )
    return dict(ChainMap(*outputs))


def _apply_employee_changes(
    table: BucketedRecordTable, accepted: DataFrame, id_mapping: DataFrame
) -> dict[str, Output]:
    dismissals = _filter_by_form(
        _get_latest_requests(
            _filter_by_form(accepted, "employee_save", "employee_dismiss")
        ),
        "employee_dismiss",
    )
    dismissals = dismissals.select(
        "id", F.lit(DISMISSED).alias("status"), "dismissal_date"
    )

    def apply_changes(df: DataFrame) -> DataFrame:
        return rekey_rows(
            update_rows(
                _apply_upserts_and_deletes(df, accepted, "employee"), dismissals
            ),
            id_mapping,
        )

    return table.rewrite(
        _union_ids(
            _filter_by_form(accepted, *STAFF_FORMS),
            id_mapping.selectExpr("new_id AS id"),
        ),
        apply_changes,
    )


def _apply_appointment_changes(
    table: BucketedRecordTable, accepted: DataFrame, id_mapping: DataFrame
) -> dict[str, Output]:
    procedure_inserts = _filter_by_form(accepted, "procedure_save").filter(
        "is_insert AND appointment_id IS NOT NULL"
    )
    procedure_inserts = procedure_inserts.withColumn("id", F.col("appointment_id"))
    inserts_after_last_edit = _filter_by_form(
        _get_latest_requests(
            _filter_by_form(accepted, "appointment_save").union(procedure_inserts)
        ),
        "procedure_save",
    )

    def apply_changes(df: DataFrame) -> DataFrame:
        updated = mark_served(
            _apply_upserts_and_deletes(df, accepted, "appointment"),
            inserts_after_last_edit,
        )
        return rekey_rows(updated.drop("changed"), id_mapping, "employee_id")

    requests = _filter_by_form(accepted, "appointment_save", "appointment_delete")
    return table.rewrite(
        _union_ids(
            requests,
            procedure_inserts,
            semi_join_parent(table.read(), "employee_id", id_mapping),
        ),
        apply_changes,
    )


def _apply_procedure_changes(
    table: BucketedRecordTable, accepted: DataFrame, id_mapping: DataFrame
) -> dict[str, Output]:
    existing = table.read()
    appointment_deletes = _filter_by_form(accepted, "appointment_delete")

    def apply_changes(df: DataFrame) -> DataFrame:
        updated = clear_links(
            _apply_upserts_and_deletes(df, accepted, "procedure"),
            appointment_deletes,
            "appointment_id",
        )
        return rekey_rows(updated, id_mapping, "employee_id")

    cascade_targets = semi_join_parent(
        existing, "appointment_id", appointment_deletes
    ), semi_join_parent(existing, "employee_id", id_mapping)
    return table.rewrite(
        _union_ids(
            _filter_by_form(accepted, "procedure_save", "procedure_delete"),
            *cascade_targets,
        ),
        apply_changes,
    )


def _apply_upserts_and_deletes(
    df: DataFrame, accepted: DataFrame, entity: str
) -> DataFrame:
    latest_requests = _get_latest_requests(
        _filter_by_form(accepted, f"{entity}_save", f"{entity}_delete")
    )
    return delete_rows(df, latest_requests).union(
        _filter_by_form(latest_requests, f"{entity}_save").select(df.columns)
    )


def _filter_by_form(requests: DataFrame, *forms: str) -> DataFrame:
    return requests.filter(F.col("form").isin(*forms))


def _union_ids(*dfs: DataFrame) -> DataFrame:
    return union_all(df.select("id") for df in dfs)


def _get_latest_requests(requests: DataFrame) -> DataFrame:
    return first_per_group(requests, ["id"], [F.desc("seq")])
