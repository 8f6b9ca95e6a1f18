"""Duplicate detection by key. Keys that contain a null are never treated as duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.joins import join_derived


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Return the keys that occur more than once, with ``first_<id_column>`` and ``group_size``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    aggregations = F.min(id_column).alias(f"first_{id_column}"), F.count("*").alias(
        "group_size"
    )
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*aggregations)
        .filter("group_size > 1")
    )


def find_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Return every row whose key occurs more than once, with ``first_<id_column>`` and ``group_size``."""
    duplicate_keys_df = find_duplicate_keys(rows, keys, id_column)
    return join_derived(rows, duplicate_keys_df, keys).select(
        *rows.columns, f"first_{id_column}", "group_size"
    )


def find_duplicates_after_first(
    rows: DataFrame, keys: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Return duplicate rows, excluding the row with the lowest ``id_column`` for each key."""
    duplicates_df = find_duplicate_rows(rows, keys, id_column)
    return duplicates_df.filter(F.col(id_column) != F.col(f"first_{id_column}")).select(
        *rows.columns
    )
