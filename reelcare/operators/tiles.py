"""Many-to-many joins whose output for one key may be far larger than its input."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.plans.scratch import materialize
from reelcare.plans.sizing import get_shuffle_partitions

ROWS_PER_TILE = 2_048
PAIRS_PER_TASK = 4_000_000
# Cap the join at this multiple of the session's shuffle partitions, regardless of the number of pairs.
MAX_WIDENING = 8


def tiled_join(
    a: DataFrame, b: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Inner join on ``keys`` and ``condition``, with the two sides aliased as ``a`` and ``b``.

    Adaptive query execution detects skew by input size, so it would leave a key with a large output in one task.
    Each hot key is instead split into a square grid of tiles: each record of ``a`` is replicated across one grid row
    and each record of ``b`` across one grid column, so every pair is compared exactly once and each tile fits in a
    task. The partition count scales with the number of pairs.
    """
    spark, row_count = a.sparkSession, F.col("count")
    key_counts = a.select(*keys).union(b.select(*keys)).groupBy(*keys).count()
    max_key_rows, max_pairs = key_counts.agg(
        F.max(row_count), F.sum((row_count / 2) ** 2 + row_count)
    ).first()
    if (max_key_rows or 0) > ROWS_PER_TILE:
        num_tiles = F.ceil(row_count / ROWS_PER_TILE).alias("_tiles")
        hot_keys = materialize(
            key_counts.filter(row_count > ROWS_PER_TILE).select(*keys, num_tiles)
        )
        a = _salt_and_replicate(a, hot_keys, keys, "_row", "_column")
        b = _salt_and_replicate(b, hot_keys, keys, "_column", "_row")
        keys = [*keys, "_row", "_column"]
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((max_pairs or 0) / PAIRS_PER_TASK),
    )
    num_partitions = min(
        target_partitions, MAX_WIDENING * get_shuffle_partitions(spark)
    )
    a = a.repartition(num_partitions, *keys).alias("a")
    b = b.repartition(num_partitions, *keys).alias("b")
    return a.join(b, list(keys)).filter(condition)


def _salt_and_replicate(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    repeated: str,
) -> DataFrame:
    num_tiles = F.coalesce("_tiles", F.lit(1))
    return rows.join(hot_keys, list(keys), "left").select(
        *rows.columns,
        F.pmod(F.xxhash64(*rows.columns), num_tiles).alias(salt_col),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias(repeated),
    )
