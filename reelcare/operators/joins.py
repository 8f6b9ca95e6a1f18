"""Lookups by id and by natural key.

None of these helpers forces a broadcast. Spark broadcasts a side when it is small enough and otherwise
uses a shuffle join, where adaptive query execution splits skewed partitions across multiple tasks.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_IN_LIST_VALUES = 200


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame],
    label_column: str,
    *,
    fill_missing: bool = False,
) -> DataFrame:
    """Union DataFrames like ``union_all``, prepending a ``label_column`` that identifies each row's source."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return union_all(labelled_dfs, fill_missing=fill_missing)


def join_derived(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup that was already aggregated or joined on ``keys``, preserving skew join optimisation.

    Spark would otherwise reuse the lookup's partitioning, which prevents it from splitting skewed
    partitions. Adding a hash of the keys as an extra join key forces a new shuffle of the lookup.
    """
    key_hash = F.hash(*keys)
    hashed_rows = rows.withColumn("_key_hash", key_hash)
    hashed_lookup = lookup.withColumn("_key_hash", key_hash)
    return hashed_rows.join(hashed_lookup, [*keys, "_key_hash"], how).drop("_key_hash")


def build_pushdown_filter(column: str, batch: DataFrame) -> Column:
    """Build a pushdown predicate that lets file scans skip most rows whose ``column`` value is not in the batch.

    Uses an IN list for up to ``MAX_IN_LIST_VALUES`` distinct values, and a min/max range otherwise.
    """
    values_df = batch.select(column).dropna()
    distinct_values = [
        value
        for (value,) in values_df.distinct()
        .select(F.col(column).cast("string"))
        .take(MAX_IN_LIST_VALUES + 1)
    ]
    if len(distinct_values) <= MAX_IN_LIST_VALUES:
        return F.col(column).isin(
            [F.lit(value).cast(values_df.dtypes[0][1]) for value in distinct_values]
        )
    bounds = values_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return F.col(column).between(
        *(F.lit(bound).cast(values_df.dtypes[0][1]) for bound in bounds)
    )


def select_ids_as(table: DataFrame, alias: str) -> DataFrame:
    """Select a table's ``id`` column, aliased to the foreign key name that references it."""
    return table.select(F.col("id").alias(alias))


def semi_join_parent(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` matches an id in ``parent``."""
    return rows.join(select_ids_as(parent, column), column, "left_semi").select(
        *rows.columns
    )


def flag_match(
    rows: DataFrame, lookup: DataFrame, on: Mapping[str, str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``lookup`` has a matching row. Null keys never match.

    ``on`` maps columns of ``rows`` to columns of ``lookup``, which must include a unique key. Adding an
    owner column alongside the id checks that the row both exists and belongs to that owner.
    """
    lookup_keys_df = lookup.select(
        *(F.col(right_key).alias(left_key) for left_key, right_key in on.items()),
        F.lit(True).alias(flag_column),
    )
    return rows.join(lookup_keys_df, list(on), "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def resolve_surrogate_key(
    rows: DataFrame, lookup: DataFrame, on: Mapping[str, str], output_column: str
) -> DataFrame:
    """Add the lowest ``lookup`` id with a matching natural key as ``output_column``, or null if there is no match."""
    natural_key = [
        F.col(right_key).alias(left_key) for left_key, right_key in on.items()
    ]
    return join_derived(
        rows,
        lookup.groupBy(*natural_key).agg(F.min("id").alias(output_column)),
        list(on),
        "left",
    )


def build_bridge_rows(
    parents: DataFrame, array_column: str, lookup: DataFrame, item_column: str
) -> DataFrame:
    """Build one bridge table row per parent and distinct ``array_column`` element found in the lookup.

    The element is returned as ``item_column`` and its lookup id as ``<item_column>_id``.
    """
    exploded_df = parents.withColumn(
        item_column, F.explode(F.array_distinct(array_column))
    ).drop(array_column)
    return exploded_df.join(
        lookup.select(
            F.col("id").alias(f"{item_column}_id"), F.col("name").alias(item_column)
        ),
        item_column,
    )
