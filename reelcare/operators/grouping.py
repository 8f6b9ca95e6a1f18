"""Partitioning helpers that keep join and aggregation task sizes bounded as tables grow."""

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.plans.sizing import (
    fits_broadcast,
    get_setting_bytes,
    get_shuffle_partitions,
)
from reelcare.session import session_settings

ROWS_PER_TASK = 500_000
# Compressed shuffle size of a row with a few numeric columns. Sorting it takes about five times as much memory.
SHUFFLED_ROW_BYTES = 16


def gather_by(
    rows: DataFrame, key: str, split_by: str, sized_like: DataFrame
) -> DataFrame:
    """Repartition by ``key`` into partitions of about ``ROWS_PER_TASK`` rows, regardless of table size.

    Spark sizes tasks by compressed bytes, a poor estimate of the groups a task must hold once its rows are exploded.
    After this step, aggregations and joins on ``key`` are partition-local. Only hot keys that would fill a task alone
    are also partitioned by ``split_by``, at the cost of extra shuffles. ``sized_like`` is a table with about the
    same row count per key that is cheaper to count, such as ``rows`` before any joins.
    """
    required_tasks = _required_task_count(sized_like)
    if required_tasks <= 1:
        return rows
    num_partitions = max(
        required_tasks, rows.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = _hot_keys(sized_like, key)
    if not hot_keys:
        return rows.repartition(num_partitions, key)
    return rows.repartition(
        num_partitions, key, F.when(F.col(key).isin(hot_keys), F.col(split_by))
    )


def bounded_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``lookup`` in tasks of about ``ROWS_PER_TASK`` rows, regardless of table sizes.

    Without a broadcast, each task sorts its rows, and Spark only splits a hot key once it has tens of millions of
    narrow rows. Keys that would fill a task alone are salted across all tasks, with lookup rows replicated per salt.
    """
    if fits_broadcast(lookup) or (required_tasks := _required_task_count(rows)) <= 1:
        return rows.join(lookup, key)
    num_partitions = max(required_tasks, get_shuffle_partitions(rows.sparkSession))
    join_keys = [key]
    if hot_keys := _hot_keys(rows, key):
        num_salts = F.when(F.col(key).isin(hot_keys), num_partitions).otherwise(1)
        rows = rows.withColumn("_shard", F.pmod(F.hash(*rows.columns), num_salts))
        lookup = lookup.withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys.append("_shard")
    return (
        rows.repartition(num_partitions, *join_keys)
        .join(lookup.repartition(num_partitions, *join_keys), join_keys)
        .drop("_shard")
    )


def limit_task_size(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager in which jobs use about one task per ``ROWS_PER_TASK`` rows of the largest table.

    Adaptive query execution then coalesces partitions only up to that size and splits skewed join partitions far
    above it. Session settings that already produce smaller tasks are preserved.
    """
    spark = tables[0].sparkSession
    required_tasks = max(map(_required_task_count, tables))
    if required_tasks <= 1:
        return nullcontext()
    task_bytes = ROWS_PER_TASK * SHUFFLED_ROW_BYTES
    byte_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * task_bytes,
        "spark.sql.files.maxPartitionBytes": 4 * task_bytes,
    }
    overrides = {
        name: str(min(limit, get_setting_bytes(spark, name)))
        for name, limit in byte_limits.items()
    }
    return session_settings(
        spark,
        {
            **overrides,
            "spark.sql.shuffle.partitions": str(
                max(required_tasks, get_shuffle_partitions(spark))
            ),
        },
    )


def _required_task_count(rows: DataFrame) -> int:
    return math.ceil(rows.count() / ROWS_PER_TASK)


def _hot_keys(rows: DataFrame, key: str) -> list:
    """Collect the keys with more than ``ROWS_PER_TASK`` rows. There are always fewer such keys than tasks."""
    key_counts_df = rows.dropna(subset=key).groupBy(key).count()
    return [
        row[key]
        for row in key_counts_df.filter(F.col("count") > ROWS_PER_TASK).collect()
    ]
