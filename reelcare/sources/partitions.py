"""Copy-on-write updates to a published table that rewrite only the Parquet partitions affected by a batch.

Other partitions keep their files. Each partition contains only its current rows, so reading the table is a
plain scan.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from posixpath import basename
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.changes import delete_rows, upsert_rows
from reelcare.operators.joins import select_ids_as
from reelcare.plans.sizing import estimated_bytes
from reelcare.sources import files
from reelcare.sources.store import Layout, Output, Store

Transform = Callable[[DataFrame], DataFrame]

BUCKET_BYTES = 64 << 20
# Approximate size of a row in Parquet, used to size a layout before the rows are written.
ROW_BYTES = 32
RUNS_PER_BUCKET = 16
_SAMPLED_BUCKETS = 9


def build_partitioned_output(
    rows: DataFrame, layout: Layout, replacing: Sequence[str | None] | None = None
) -> Output:
    """Build a partitioned, sorted output that overwrites the whole table or only the ``replacing`` partitions."""
    return Output(layout.arrange(rows), layout=layout, replacing=replacing)


def get_affected_partitions(batch: DataFrame, layout: Layout) -> list[str | None]:
    """Return the distinct partition values of the rows in a batch."""
    return [
        value
        for (value,) in batch.select(F.expr(layout.expression).cast("string"))
        .distinct()
        .collect()
    ]


def rewrite_partitions(
    store: Store, name: str, layout: Layout, batch: DataFrame, change: Transform
) -> dict[str, Output]:
    """Return the outputs to commit to apply ``change`` to the partitions affected by ``batch``.

    A table that does not have this layout yet is transformed and repartitioned in a one-time full rewrite.
    """
    if store.layout(name) != layout:
        return {name: build_partitioned_output(change(store.read(name)), layout)}
    if not (affected := get_affected_partitions(batch, layout)):
        return {}
    return {
        name: build_partitioned_output(
            change(store.read_partitions(name, affected).drop(layout.column)),
            layout,
            affected,
        )
    }


class BucketedTable:
    """A published table hash-bucketed by key, so that a change rewrites only the affected buckets.

    ``together`` is the SQL expression on the key that is hashed to assign a bucket. By default it groups contiguous
    ranges of the first key column, so that new and recent ids affect few buckets. A table is rebucketed once it
    exceeds twice the target size of its buckets; one published with non-hash partitioning keeps that layout.
    ``starting`` is the initial data used until the first commit, or the schema of an empty table. Null keys never
    match, so rows with a null key are retained.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: Sequence[str] = ("id",),
        starting: DataFrame | str | None = None,
        *,
        together: str | None = None,
        least_buckets: int = 1,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self._starting = (
            store.spark.createDataFrame([], starting).limit(0)
            if isinstance(starting, str)
            else starting
        )
        self._together = together
        self._least_buckets = least_buckets

    def read(self) -> DataFrame:
        """Read all current rows."""
        return self._starting if self._is_new() else self.store.read(self.name)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys``, scanning only the matching buckets."""
        if layout := self._held_layout():
            rows = self.store.read_partitions(
                self.name, get_affected_partitions(keys, layout)
            ).drop(layout.column)
        else:
            rows = self.read()
        return rows.join(
            keys.select(self.key).distinct(), self.key, "left_semi"
        ).select(rows.columns)

    def rewrite(self, batch: DataFrame, change: Transform) -> dict[str, Output]:
        """Return the outputs to commit to apply ``change``.

        ``change`` may insert, update or delete only rows with the batch's keys.
        """
        if (layout := self.store.layout(self.name)) and not layout.buckets:
            affected = self.rows_of(batch)
            return rewrite_partitions(
                self.store,
                self.name,
                layout,
                affected.unionByName(change(affected)),
                change,
            )
        layout = self._layout_for(batch)
        if self._is_new():
            return {self.name: build_partitioned_output(change(self._starting), layout)}
        return rewrite_partitions(self.store, self.name, layout, batch, change)

    def upsert(self, rows: DataFrame) -> dict[str, Output]:
        """Return the outputs to commit to upsert ``rows`` by key."""
        return self.rewrite(
            rows, lambda existing: upsert_rows(existing, rows, self.key)
        )

    def delete(self, keys: DataFrame) -> dict[str, Output]:
        """Return the outputs to commit to delete the rows whose first key column matches an id in ``keys``."""
        return self.rewrite(
            select_ids_as(keys, self.key[0]),
            lambda existing: delete_rows(existing, keys, self.key[0]),
        )

    def _is_new(self) -> bool:
        return self._starting is not None and not self.store.has(self.name)

    def _held_layout(self) -> Layout | None:
        layout = self.store.layout(self.name)
        return layout if layout and layout.buckets else None

    def _bucketed_bytes(self) -> float:
        """Estimate the table size from a sample of buckets. A bucket spans several folders after an append."""
        bucket_folders = defaultdict(list)
        for folder in self.store.paths(self.name):
            bucket_folders[basename(folder)].append(folder)
        sample = list(bucket_folders.values())[:_SAMPLED_BUCKETS]
        sizes = [
            sum(files.folder_size_bytes(self.store.spark, folder) for folder in folders)
            for folders in sample
        ]
        return median(sizes or [0]) * len(bucket_folders)

    def _layout_for(self, batch: DataFrame) -> Layout:
        if current_layout := self._held_layout():
            size_bytes = self._bucketed_bytes()
            if size_bytes <= 2 * BUCKET_BYTES * current_layout.buckets:
                return current_layout
        else:
            size_bytes = estimated_bytes(self.read())
        size_bytes += batch.count() * ROW_BYTES
        num_buckets = max(math.ceil(size_bytes / BUCKET_BYTES), self._least_buckets)
        key_range_size = math.ceil(
            (size_bytes + 1) / ROW_BYTES / num_buckets / RUNS_PER_BUCKET
        )
        bucket_key = self._together or f"{self.key[0]} DIV {key_range_size}"
        return Layout(
            "bucket",
            f"int(pmod(xxhash64({bucket_key}), {num_buckets}))",
            self.key,
            num_buckets,
        )
