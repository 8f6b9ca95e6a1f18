"""Join-based insert, update and delete operators that apply a batch to a table and return the resulting table.

Every table has a unique, non-null ``id``. ``keys`` arguments must have an ``id`` column with no duplicates.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.joins import flag_match, select_ids_as
from reelcare.operators.numbering import assign_ids
from reelcare.plans.scratch import materialize


class MatchResult(NamedTuple):
    """Matched ids, and unmatched requests with an ``errors`` column."""

    keys: DataFrame
    rejected: DataFrame


class RestrictedDeleteResult(NamedTuple):
    """Deletable ids, rejected requests with an ``errors`` column, and the outcome for each requested id.

    ``outcomes`` has ``id``, ``outcome`` (``unknown``, ``refused`` or ``deleted``) and the child row counts.
    """

    keys: DataFrame
    rejected: DataFrame
    outcomes: DataFrame


def update_rows(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Update target rows by id with the columns in ``updates``. Nulls overwrite values; unknown ids are ignored.

    Columns missing from the target are added and are null for unmatched rows. Ids in ``updates`` must be unique.
    """
    update_columns = [column for column in updates.columns if column != "id"]
    new = F.col("_new")
    assignments = {
        column: (
            F.when(new.isNull(), F.col(column)).otherwise(new[column])
            if column in target.columns
            else new[column]
        )
        for column in update_columns
    }
    joined_df = target.join(
        updates.select("id", F.struct(*update_columns).alias("_new")), "id", "left"
    )
    return joined_df.withColumns(assignments).drop("_new")


def upsert_rows(
    target: DataFrame, rows: DataFrame, key_columns: Sequence[str] = ("id",)
) -> DataFrame:
    """Upsert full rows into the target on ``key_columns``. Columns missing from the target are ignored."""
    unchanged_df = target.join(
        rows.select(*key_columns), list(key_columns), "left_anti"
    )
    return unchanged_df.select(target.columns).union(rows.select(target.columns))


def prepare_changes(
    target: DataFrame,
    batch: DataFrame,
    order_by: str = "seq",
    id_mark: int | None = None,
) -> DataFrame:
    """Prepare a batch of full rows for writing, labelling each with its ``change`` type.

    Rows with an id are ``updated``. The rest are ``inserted`` in order, with ids starting above both the target's
    maximum id and the high-water mark ``id_mark``.
    """
    updates_df = batch.filter("id IS NOT NULL").select(
        *target.columns, F.lit("updated").alias("change")
    )
    inserts_df = assign_ids(
        batch.filter("id IS NULL").select(*target.columns, order_by),
        [order_by],
        target,
        mark=id_mark,
    )
    return updates_df.union(inserts_df.select(*target.columns, F.lit("inserted")))


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    order_by: str = "seq",
    id_mark: int | None = None,
) -> DataFrame:
    """Merge the output of ``prepare_changes`` into the target.

    Unmatched target rows are labelled ``kept``. Updates to unknown ids are ignored.
    """
    changes_df = prepare_changes(target, batch, order_by, id_mark)
    updated_df = update_rows(target, changes_df.filter("change = 'updated'")).fillna(
        {"change": "kept"}
    )
    return updated_df.unionByName(changes_df.filter("change = 'inserted'"))


def match_requests(
    target: DataFrame, requests: DataFrame, owner: Sequence[str] = ()
) -> MatchResult:
    """Match requests to target rows on ``id`` and all ``owner`` columns. Null keys never match."""
    join_keys = ["id", *owner]
    matched_df = materialize(
        target.select(join_keys).join(requests.select(join_keys).distinct(), join_keys)
    )
    return MatchResult(
        matched_df.select("id"),
        requests.join(matched_df, join_keys, "left_anti").withColumn(
            "errors", F.lit("unknown")
        ),
    )


def delete_rows(rows: DataFrame, keys: DataFrame, column: str = "id") -> DataFrame:
    """Delete rows whose ``column`` value is in ``keys``. Pass a foreign key column to cascade a delete."""
    return rows.join(select_ids_as(keys, column), column, "left_anti").select(
        *rows.columns
    )


def clear_links(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Set a foreign key to null where it references a deleted key (ON DELETE SET NULL)."""
    flagged_df = flag_match(rows, keys, {column: "id"}, "_deleted")
    return flagged_df.withColumn(
        column, F.when(~F.col("_deleted"), F.col(column))
    ).select(*rows.columns)


def restrict_deletes(
    parent: DataFrame,
    requests: DataFrame,
    children: Mapping[str, DataFrame],
    column: str,
) -> RestrictedDeleteResult:
    """Validate delete requests by ``id``, rejecting unknown or still-referenced parents (ON DELETE RESTRICT).

    ``children`` maps each output count column to its child table. ``column`` is the foreign key in those tables.
    """
    counts_df = flag_match(
        requests.select("id").dropna().distinct(), parent, {"id": "id"}, "known"
    )
    for count_column, child_df in children.items():
        child_counts_df = child_df.groupBy(F.col(column).alias("id")).agg(
            F.count("*").alias(count_column)
        )
        counts_df = counts_df.join(child_counts_df, "id", "left")
    is_referenced = F.coalesce(*children).isNotNull()
    outcome = (
        F.when(~F.col("known"), "unknown")
        .when(is_referenced, "refused")
        .otherwise("deleted")
    )
    outcomes_df = materialize(
        counts_df.select("id", outcome.alias("outcome"), *children).fillna(
            0, list(children)
        )
    )
    checked_df = requests.join(
        outcomes_df.selectExpr("id", "outcome AS errors"), "id", "left"
    ).fillna({"errors": "unknown"})
    return RestrictedDeleteResult(
        outcomes_df.filter("outcome = 'deleted'").select("id"),
        checked_df.filter("errors <> 'deleted'"),
        outcomes_df,
    )


def rekey_rows(rows: DataFrame, mapping: DataFrame, column: str = "id") -> DataFrame:
    """Replace ``column`` with ``new_id`` wherever it matches an ``id`` in ``mapping``."""
    joined_df = rows.join(
        mapping.select(F.col("id").alias(column), "new_id"), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("new_id", column)).select(
        *rows.columns
    )
