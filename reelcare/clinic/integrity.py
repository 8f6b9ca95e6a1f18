"""Audit the integrity of the clinic's raw tables and enforce all constraints on load."""

from collections.abc import Container, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.rules import (
    PROCEDURES,
    RULES,
    split_lookups,
    derive_appointment_status,
)
from reelcare.operators.constraints import (
    ValidationResult,
    TableRules,
    foreign_key_violations,
    enforce_constraints,
    unique_key_violations,
    row_violations,
)
from reelcare.operators.joins import flag_match, union_with_label
from reelcare.plans.parallel import map_concurrently

# Each table depends only on tables in earlier stages.
LOAD_STAGES = (
    ("clinic_lookups",),
    ("employees", "services", "patients"),
    ("appointments",),
    (PROCEDURES,),
)
_CHILD_COUNTS = {
    "appointments": "appointment_count",
    PROCEDURES: "procedure_count",
    "employees": "employee_count",
    "services": "service_count",
}


def check_row_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row's violations of required-value, range, status and cross-column rules."""
    return union_with_label(
        {name: row_violations(tables[name], rules) for name, rules in RULES.items()},
        "table_name",
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame], skipped: Container[tuple[str, str]] = ()
) -> DataFrame:
    """Return foreign key values with no matching parent row. Invalid parent rows still count as matches.

    ``skipped`` contains the (table, column) pairs of foreign keys that are checked elsewhere.
    """
    parents = {**tables, **split_lookups(tables["clinic_lookups"])}
    violations = {}
    for name, rules in RULES.items():
        if foreign_keys := {
            column: parent
            for column, parent in rules.foreign_keys.items()
            if (name, column) not in skipped
        }:
            violations[name] = foreign_key_violations(
                tables[name], TableRules(foreign_keys=foreign_keys), parents
            )
    return union_with_label(violations, "table_name")


def check_double_bookings(appointments: DataFrame) -> DataFrame:
    """Return active appointments that share a doctor and start time with another active appointment."""
    return unique_key_violations(appointments, RULES["appointments"].unique)


def check_procedure_ownership(
    procedures: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Return procedures whose linked appointment is missing or belongs to a different doctor."""
    bookings = appointments.selectExpr(
        "id AS appointment_id", "employee_id AS booked_employee_id", "true AS found"
    )
    return find_ownership_violations(
        procedures.filter("appointment_id IS NOT NULL").join(
            bookings, "appointment_id", "left"
        )
    )


def find_ownership_violations(linked_procedures: DataFrame) -> DataFrame:
    """Return ownership violations from procedures joined with their booking's ``found`` and ``booked_employee_id``."""
    reason = F.when(F.col("found"), "other_doctor").otherwise("missing")
    return linked_procedures.filter(
        "(employee_id = booked_employee_id) IS NOT TRUE"
    ).select(
        "id",
        "appointment_id",
        "employee_id",
        "booked_employee_id",
        reason.alias("reason"),
    )


def count_child_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each child table, valid or not, that reference each patient, service and lookup."""
    parents = {name: tables[name] for name in ("patients", "services")} | split_lookups(
        tables["clinic_lookups"]
    )
    count_columns = list(_CHILD_COUNTS.values())

    def unpivot_foreign_keys(child: str) -> DataFrame:
        keys = [
            f"'{parent}', {column}"
            for column, parent in RULES[child].foreign_keys.items()
            if parent in parents
        ]
        return tables[child].selectExpr(
            f"stack({len(keys)}, {', '.join(keys)}) AS (table_name, id)"
        )

    references = union_with_label(
        {
            count_column: unpivot_foreign_keys(child)
            for child, count_column in _CHILD_COUNTS.items()
        },
        "counted_as",
    )
    count_exprs = (
        F.count_if(F.col("counted_as") == name).alias(name) for name in count_columns
    )
    references = references.groupBy("table_name", "id").agg(*count_exprs)
    parent_ids = union_with_label(
        {name: df.select("id") for name, df in parents.items()}, "table_name"
    )
    reference_counts = parent_ids.join(references, ["table_name", "id"], "left")
    return reference_counts.withColumn(
        "deletable", F.coalesce(*count_columns).isNull()
    ).fillna(0, count_columns)


def mark_served(appointments: DataFrame, new_procedures: DataFrame) -> DataFrame:
    """Mark appointments linked to new procedures as done, and flag status changes in ``changed``."""
    served_ids = new_procedures.select("appointment_id").distinct()
    new_status = derive_appointment_status(F.col("served"))
    flagged = flag_match(appointments, served_ids, {"id": "appointment_id"}, "served")
    return flagged.withColumns(
        {"changed": ~new_status.eqNullSafe(F.col("status")), "status": new_status}
    ).drop("served")


def enforce_all(exports: Mapping[str, DataFrame]) -> dict[str, ValidationResult]:
    """Split each export into valid and rejected rows, processing parents first to preserve referential integrity."""
    spark = exports["clinic_lookups"].sparkSession
    results: dict[str, ValidationResult] = {}
    parents: dict[str, DataFrame] = {}
    for stage in LOAD_STAGES:
        results |= map_concurrently(
            spark,
            lambda name: enforce_constraints(exports[name], RULES[name], parents),
            stage,
        )
        parents |= {name: results[name].kept for name in stage}
        parents |= split_lookups(parents["clinic_lookups"])
    return results
