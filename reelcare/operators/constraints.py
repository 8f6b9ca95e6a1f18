"""Integrity constraints evaluated as queries over whole tables.

Rules are declared once per table. Auditing lists their violations, while enforcing them splits
the table into valid rows and rows to quarantine.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.operators.duplicates import (
    find_duplicate_rows,
    find_duplicates_after_first,
    find_duplicate_keys,
)
from reelcare.operators.joins import select_ids_as, join_derived, union_with_label
from reelcare.plans.scratch import materialize, release
from reelcare.plans.sizing import fits_broadcast

# Name of the quarantine table that load jobs write rejected rows to.
REJECTED_ROWS = "rejected_rows"


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on ``columns``, limited to rows that satisfy the SQL predicate ``where``."""

    rule: str
    columns: tuple[str, ...]
    where: str = "true"


@dataclass(frozen=True)
class TableRules:
    """Constraints for a table with a unique ``id``.

    ``checks`` maps rule names to SQL predicates; as in SQL, a predicate that evaluates to null passes.
    ``foreign_keys`` maps columns to the parent tables whose ids they reference; nulls are allowed.
    """

    required: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    unique: UniqueKey | None = None

    @property
    def row_checks(self) -> dict[str, str]:
        """All row-level predicates (NOT NULL and CHECK), keyed by rule name."""
        return {
            **{f"{column}_null": f"{column} IS NOT NULL" for column in self.required},
            **self.checks,
        }


class ValidationResult(NamedTuple):
    """A table split into valid and rejected rows. ``rejected`` has the table's columns plus ``errors``."""

    kept: DataFrame
    rejected: DataFrame


def failed_checks(checks: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the checks that are false for a row, in the given order."""
    failed_names = (
        F.expr(f"CASE WHEN NOT ({condition}) THEN '{name}' END")
        for name, condition in checks.items()
    )
    return F.concat_ws(",", *failed_names)


def row_violations(rows: DataFrame, rules: TableRules) -> DataFrame:
    """Return ``id`` and ``rule`` for every NOT NULL or CHECK violation, using a single scan."""
    invalid_df = rows.filter(
        " OR ".join(f"NOT ({condition})" for condition in rules.row_checks.values())
        or "false"
    )
    return invalid_df.select(
        "id", F.explode(F.split(failed_checks(rules.row_checks), ",")).alias("rule")
    )


def unique_key_violations(rows: DataFrame, unique_key: UniqueKey) -> DataFrame:
    """Return ``id``, the key columns, ``first_id`` and ``group_size`` for every row with a duplicate key."""
    return find_duplicate_rows(
        rows.filter(unique_key.where).select("id", *unique_key.columns),
        unique_key.columns,
    )


def foreign_key_violations(
    rows: DataFrame, rules: TableRules, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``id``, ``column_name`` and ``missing_id`` for every foreign key with no matching parent row."""
    orphans_by_column = {
        column: rows.select("id", F.col(column).alias("missing_id"))
        .filter("missing_id IS NOT NULL")
        .join(select_ids_as(tables[parent], "missing_id"), "missing_id", "left_anti")
        for column, parent in rules.foreign_keys.items()
    }
    return union_with_label(orphans_by_column, "column_name").select(
        "id", "column_name", "missing_id"
    )


def audit(
    rows: DataFrame, rules: TableRules, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``id`` and ``rule`` for every violation, evaluating each rule independently on the unfiltered tables."""
    invalid_df = _with_errors(rows, rules, tables).filter("errors <> ''")
    violations_df = invalid_df.select(
        "id", F.explode(F.split("errors", ",")).alias("rule")
    )
    if unique_key := rules.unique:
        duplicates_df = find_duplicates_after_first(
            rows.filter(unique_key.where).select("id", *unique_key.columns),
            unique_key.columns,
        )
        violations_df = violations_df.union(
            duplicates_df.select("id", F.lit(unique_key.rule))
        )
    return violations_df


def enforce_constraints(
    rows: DataFrame, rules: TableRules, parents: Mapping[str, DataFrame]
) -> ValidationResult:
    """Split a table into valid and rejected rows, as a database would when inserting them in id order.

    A rejected row lists every row-level and foreign key constraint it violates. Among the remaining rows,
    the lowest id is kept for each unique key. A single pass selects the candidates for rejection (invalid rows
    and rows with a duplicate key), and all further checks run on that subset.
    """
    checked_df = _with_errors(rows, rules, parents).select(*rows.columns, "errors")
    is_invalid = F.col("errors") != ""
    if unique_key := rules.unique:
        duplicate_keys_df = find_duplicate_keys(
            rows.filter(unique_key.where), unique_key.columns
        )
        candidates_df = join_derived(
            checked_df, duplicate_keys_df, unique_key.columns, "left"
        ).filter(is_invalid | F.col("group_size").isNotNull())
        candidates_df = materialize(candidates_df.select(checked_df.columns))
        duplicates_df = find_duplicates_after_first(
            candidates_df.filter(~is_invalid).filter(unique_key.where),
            unique_key.columns,
        )
        rejected_df = materialize(
            candidates_df.filter(is_invalid).union(
                duplicates_df.withColumn("errors", F.lit(unique_key.rule))
            )
        )
        release(candidates_df)
    else:
        rejected_df = materialize(checked_df.filter(is_invalid))
    return ValidationResult(rows.join(rejected_df, "id", "left_anti"), rejected_df)


def build_quarantine_table(rejected_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union rejected rows from several tables into ``table_name``, ``id``, ``errors`` and the full JSON ``record``."""
    records_by_table = {
        table_name: df.select(
            "id",
            "errors",
            F.to_json(F.struct(*df.drop("errors").columns)).alias("record"),
        )
        for table_name, df in rejected_by_table.items()
    }
    return union_with_label(records_by_table, "table_name")


def _with_errors(
    rows: DataFrame, rules: TableRules, parents: Mapping[str, DataFrame]
) -> DataFrame:
    checks = rules.row_checks
    for column, parent in rules.foreign_keys.items():
        parent_keys_df = parents[parent].selectExpr(
            f"id AS {column}", f"true AS {column}_found"
        )
        if fits_broadcast(parent_keys_df):
            # A broadcast join has no skewed partition to split, and the broadcast is several times smaller keyed on id alone.
            rows = rows.join(parent_keys_df, column, "left")
        else:
            rows = join_derived(rows, parent_keys_df, [column], "left")
        checks[f"{column.removesuffix('_id')}_missing"] = (
            f"{column} IS NULL OR {column}_found IS TRUE"
        )
    return rows.withColumn("errors", failed_checks(checks))
