"""Repeated joins of one large table to values that change in every iteration of a model."""

import math
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.plans.scratch import materialize
from reelcare.plans.sizing import fits_broadcast, get_shuffle_partitions

ROWS_PER_SHARD = 20_000
# Upper limit on both the keys sorted and the groups aggregated by one task of the grid.
KEYS_PER_BAND = 2_000_000


class RepeatedJoin:
    """Context manager for repeated inner joins on ``key`` that shuffle and sort ``rows`` at most once.

    Values that are small enough are broadcast. Otherwise the rows are partitioned by key and cached, with hot keys
    salted into shards, and only the values are shuffled. Lost cache partitions are recomputed.

    Set ``grouped_by`` to the column by which each join will be aggregated. If partitioned by key alone, a task would
    rarely hold two rows of a group, and the aggregation would shuffle nearly all of them. The rows are instead cached
    in a grid of key bands by group bands: a value is shuffled once per group band, a partial sum once per key band.
    """

    def __init__(self, rows: DataFrame, key: str, grouped_by: str | None = None):
        self.rows = rows
        self.key = key
        self.grouped_by = grouped_by
        self._laid_out: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._laid_out is not None:
            self._laid_out.unpersist()

    def to(self, values: DataFrame) -> DataFrame:
        """Join the rows to ``values``, which must have one row per key."""
        if self._bands:
            return self._in_grid(values, *self._bands)
        if fits_broadcast(values):
            return self.rows.join(values, self.key)
        join_keys = [self.key, "_shard"]
        num_shards = F.coalesce("_shards", F.lit(1))
        if self._laid_out is None:
            salt = F.pmod(F.xxhash64(*self.rows.columns), num_shards).alias("_shard")
            salted = self.rows.join(self._hot_keys, self.key, "left").select(
                *self.rows.columns, salt
            )
            partitioned = salted.repartition(
                get_shuffle_partitions(self.rows.sparkSession), *join_keys
            )
            self._laid_out = partitioned.sortWithinPartitions(*join_keys).persist()
        replicated_values = values.join(self._hot_keys, self.key, "left").select(
            *values.columns,
            F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("_shard"),
        )
        return self._laid_out.join(replicated_values, join_keys).drop("_shard")

    def _in_grid(
        self, values: DataFrame, key_bands: int, group_bands: int
    ) -> DataFrame:
        def partition_by_cell(df: DataFrame, group_band: Column) -> DataFrame:
            cell_id = F.pmod(F.xxhash64(self.key), key_bands) * group_bands + F.col(
                "_cell"
            )
            with_cell_id = df.withColumn("_cell", group_band).withColumn(
                "_cell", cell_id.cast("int")
            )
            return with_cell_id.repartitionById(key_bands * group_bands, "_cell")

        if self._laid_out is None:
            partitioned = partition_by_cell(
                self.rows, F.pmod(F.xxhash64(self.grouped_by), group_bands)
            )
            self._laid_out = partitioned.sortWithinPartitions(
                self.key, "_cell"
            ).persist()
            # Populate the cache so that later plans can see its partitioning and sort order.
            self._laid_out.count()
        cast_values = values.withColumn(
            self.key, F.col(self.key).cast(self.rows.schema[self.key].dataType)
        )
        replicated_values = partition_by_cell(
            cast_values, F.explode(F.sequence(F.lit(0), F.lit(group_bands - 1)))
        )
        return self._laid_out.join(
            replicated_values.hint("merge"), [self.key, "_cell"]
        ).drop("_cell")

    @cached_property
    def _bands(self) -> tuple[int, int] | None:
        """Key and group band counts; None if rows are ungrouped, broadcastable or fewer than the replicated values."""
        if self.grouped_by is None or fits_broadcast(self.rows):
            return None
        distinct_counts = map(F.approx_count_distinct, (self.key, self.grouped_by))
        num_rows, num_keys, num_groups = self.rows.agg(
            F.count("*"), *distinct_counts
        ).first()
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        small_dim = max(
            math.isqrt(num_cores), math.ceil(min(num_keys, num_groups) / KEYS_PER_BAND)
        )
        large_dim = max(
            num_cores // small_dim, math.ceil(max(num_keys, num_groups) / KEYS_PER_BAND)
        )
        key_bands, group_bands = (
            (small_dim, large_dim) if num_keys < num_groups else (large_dim, small_dim)
        )
        return (key_bands, group_bands) if num_keys * group_bands < num_rows else None

    @cached_property
    def _hot_keys(self) -> DataFrame:
        shard_counts = self.rows.groupBy(self.key).agg(
            F.ceil(F.count("*") / ROWS_PER_SHARD).alias("_shards")
        )
        return materialize(shard_counts.filter("_shards > 1"))
