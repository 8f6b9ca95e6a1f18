"""Referential integrity checks that use a store's bucketed key indexes when current and fall back to its tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic import integrity
from reelcare.clinic.rules import PROCEDURES, RULES
from reelcare.operators.joins import union_all
from reelcare.sources.links import ForeignKeyIndex
from reelcare.sources.store import Store

# Parent tables that grow with the clinic, mapped to the columns their child rows must match. Others need no bucketing.
_LARGE_PARENTS = {"patients": [], "employees": [], "appointments": ["employee_id"]}


def get_large_table_links(store: Store) -> list[ForeignKeyIndex]:
    """Return an index for each foreign key that references patients, employees or appointments."""
    return [
        ForeignKeyIndex(store, child, column, parent, _LARGE_PARENTS[parent])
        for child, rules in RULES.items()
        for column, parent in rules.foreign_keys.items()
        if parent in _LARGE_PARENTS
    ]


def find_dangling_references(store: Store) -> DataFrame:
    """Return ``table_name``, ``id``, ``column_name`` and ``missing_id`` for every foreign key with no parent row."""
    current_indexes = {
        (link.child, link.column): link
        for link in get_large_table_links(store)
        if link.is_current()
    }
    unindexed_violations = integrity.check_foreign_keys(
        {name: store.read(name) for name in RULES}, skipped=current_indexes
    )
    return union_all(
        [unindexed_violations, *map(_find_orphan_rows, current_indexes.values())]
    )


def find_mislinked_procedures(store: Store) -> DataFrame:
    """Find procedures whose linked appointment is missing or belongs to another doctor."""
    link = ForeignKeyIndex(
        store,
        PROCEDURES,
        "appointment_id",
        "appointments",
        _LARGE_PARENTS["appointments"],
    )
    if link.is_current():
        return integrity.find_ownership_violations(
            link.joined().withColumnRenamed("parent_employee_id", "booked_employee_id")
        )
    return integrity.check_procedure_ownership(
        *store.read_all(PROCEDURES, "appointments")
    )


def _find_orphan_rows(link: ForeignKeyIndex) -> DataFrame:
    table = F.lit(link.child).alias("table_name")
    column = F.lit(link.column).alias("column_name")
    return (
        link.joined()
        .filter("NOT found")
        .select(table, "id", column, F.col(link.column).alias("missing_id"))
    )
