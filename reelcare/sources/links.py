"""Foreign key indexes: co-bucketed child and parent tables that let repeated integrity checks avoid a shuffle."""

import hashlib
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.plans.parallel import map_concurrently
from reelcare.plans.scratch import materialize, scratch_scope
from reelcare.sources.buckets import BucketSpec
from reelcare.sources.store import Output, Store

ROWS_PER_BUCKET = 4_000_000
ROWS_PER_SHARD = 200_000


class ForeignKeyIndex:
    """A bucketed index on the foreign key ``column`` of ``child``, which references the ids of ``parent``.

    The index stores only the ids, the key and the ``carried`` columns, which both tables must have. To limit bucket
    skew, the rows of a hot key are salted into shards and the parent row is replicated to each shard. The index
    records a fingerprint of its source files and becomes stale as soon as either table changes.
    """

    def __init__(
        self,
        store: Store,
        child: str,
        column: str,
        parent: str,
        carried: Sequence[str] = (),
    ):
        self.store = store
        self.child = child
        self.column = column
        self.parent = parent
        self.carried = list(carried)
        self.name = f"{child}_by_{column}"
        self._parent_name = f"{self.name}_parents"

    @cached_property
    def stamp(self) -> int:
        """A fingerprint of both tables' source files and the ``carried`` column names, cached on first access."""
        sources = repr(
            (self.store.stamp(self.child), self.store.stamp(self.parent), self.carried)
        )
        return int.from_bytes(
            hashlib.sha256(sources.encode()).digest()[:8], signed=True
        )

    def is_current(self) -> bool:
        """Return whether the index exists in the store and is up to date with both tables."""
        return self.store.has(self.name) and self.store.mark(self.name) == self.stamp

    def joined(self) -> DataFrame:
        """Left join the child rows with a non-null key to their parents.

        Returns id, the key, the ``carried`` columns, their parent values as ``parent_<name>``, and a ``found`` flag.
        """
        if not self.is_current():
            raise ValueError(
                f"{self.name} is not current in {self.store.root}; refresh it first"
            )
        children, parents = self.store.read_all(self.name, self._parent_name)
        joined_df = children.join(
            parents.withColumn("found", F.lit(True)), [self.column, "shard"], "left"
        )
        return joined_df.withColumn("found", F.col("found").isNotNull()).drop("shard")

    def bucketed(self) -> dict[str, Output]:
        """Build the bucketed child and parent outputs to publish."""
        key = self.column
        num_shards = F.coalesce("shards", F.lit(1))
        children = (
            self.store.read(self.child)
            .filter(F.col(key).isNotNull())
            .select("id", key, *self.carried)
        )
        parent_columns = (F.col(name).alias(f"parent_{name}") for name in self.carried)
        parents = self.store.read(self.parent).select(
            F.col("id").alias(key), *parent_columns
        )

        shard_counts = children.groupBy(key).agg(
            F.ceil(F.count("*") / ROWS_PER_SHARD).alias("shards")
        )
        hot_keys = materialize(shard_counts.filter("shards > 1"))
        salted = children.join(hot_keys, key, "left").withColumn(
            "shard", F.pmod(F.xxhash64("id"), num_shards)
        )
        replicated = parents.join(hot_keys, key, "left").withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )

        row_count = sum(
            table.count() for table in self.store.read_all(self.child, self.parent)
        )
        max_buckets = int(
            self.store.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        bucketing = BucketSpec(
            [key, "shard"],
            min(math.ceil((row_count + 1) / ROWS_PER_BUCKET), max_buckets),
        )
        index_tables = {self.name: salted, self._parent_name: replicated}
        return {
            name: Output(df.drop("shards"), bucketing=bucketing)
            for name, df in index_tables.items()
        }


def refresh_fk_indexes(store: Store, indexes: Sequence[ForeignKeyIndex]) -> None:
    """Rebuild the stale indexes and publish them in one commit. Up-to-date indexes are not rewritten."""
    if not (stale := [index for index in indexes if not index.is_current()]):
        return
    # Compute fingerprints before reading, so that a file arriving during the rebuild leaves the index stale.
    fingerprints = {index.name: index.stamp for index in stale}
    with scratch_scope(store.spark):
        output_pairs = map_concurrently(
            store.spark, ForeignKeyIndex.bucketed, stale
        ).values()
        store.commit(
            {name: output for pair in output_pairs for name, output in pair.items()},
            fingerprints,
        )
