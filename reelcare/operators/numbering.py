"""Row numbers, ranks and consecutive ids, computed without moving a table or large group into a single partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.plans.scratch import checkpoint_ordered
from reelcare.plans.sizing import fits_broadcast, get_shuffle_partitions

SortKeys = Sequence[Column | str]

# Groups up to this size are not worth splitting over several tasks.
SMALL_GROUP_ROWS = 20_000
POSITIONS_PER_BLOCK = 16_384
PROBED_ROWS = 2_000
# monotonically_increasing_id stores the per-partition row index in this many low bits, and the partition id above them.
_COUNTER_BITS = 33


def top_rows(rows: DataFrame, order_by: SortKeys, n: int | None) -> DataFrame:
    """Return the top ``n`` rows, or all rows if ``n`` is ``None``, with a 1-based ``row_no``."""
    if n is None:
        return number_rows(rows, order_by)
    row_no = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).withColumn("row_no", row_no.cast("bigint"))


def top_joined_rows(
    table: DataFrame,
    order_by: SortKeys,
    join_fn: Callable[[DataFrame], DataFrame],
    then_by: SortKeys,
    n: int | None,
    large_join_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``top_rows`` of ``join_fn(table)``, where the leading sort keys are columns of ``table``.

    The first rows of a large table nearly always produce the full result and are few enough to broadcast,
    which avoids a large shuffle. If they produce fewer than ``n`` rows, the whole table is joined instead.
    Pass ``large_join_fn`` if that join needs a different plan to produce the same rows without a broadcast.
    """
    sort_keys = [*order_by, *then_by]
    if fits_broadcast(table):
        return top_rows(join_fn(table), sort_keys, n)
    if n is not None:
        # Exclude rows tied with the last one, since more ties may exist beyond the limit.
        head_df = table.orderBy(*order_by).limit(PROBED_ROWS)
        head_df = head_df.withColumn(
            "_reach", F.cume_dist().over(Window.orderBy(*order_by))
        ).filter("_reach < 1")
        top_df = checkpoint_ordered(
            top_rows(join_fn(F.broadcast(head_df.drop("_reach"))), sort_keys, n)
        )
        if top_df.count() == n:
            return top_df
    return top_rows((large_join_fn or join_fn)(table), sort_keys, n)


def top_per_group(
    rows: DataFrame, group_keys: Sequence[str], order_by: SortKeys, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with ``row_no``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    ranked_df = rows.withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col("row_no") <= n).withColumn(
        "row_no", F.col("row_no").cast("bigint")
    )


def first_per_group(
    rows: DataFrame, group_keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group_keys, order_by, 1).drop("row_no")


def number_rows(
    rows: DataFrame, order_by: SortKeys, name: str = "row_no", first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers starting at ``first``. The result is sorted, and is written in that order.

    Rows are indexed within each range partition; only the partition row counts are collected to the driver.
    ``order_by`` should uniquely order the rows for the numbering to be deterministic.
    """
    indexed_df = _sort_with_partition_index(rows, order_by)
    partition_sizes = dict(indexed_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        F.col("_part")
    ]
    return indexed_df.withColumn(name, partition_offset + F.col("_index")).drop(
        "_part", "_index"
    )


def number_within(
    rows: DataFrame,
    group_key: str,
    order_by: SortKeys,
    name: str = "row_no",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Assign 1-based row numbers within each group, regardless of group size.

    With P shuffle partitions, only the P largest groups can exceed the average partition size. Those
    use a distributed sort, while all others use a regular window function. ``sized_like`` is a table
    with about the same group sizes that is cheaper to count, such as ``rows`` before any joins.
    """
    group_sizes_df = (
        (rows if sized_like is None else sized_like).groupBy(group_key).count()
    )
    large_groups_df = group_sizes_df.filter(F.col("count") > SMALL_GROUP_ROWS).orderBy(
        F.desc("count")
    )
    hot_keys = [
        row[group_key]
        for row in large_groups_df.take(get_shuffle_partitions(rows.sparkSession))
    ]
    row_no = (
        F.row_number()
        .over(Window.partitionBy(group_key).orderBy(*order_by))
        .cast("bigint")
    )
    if not hot_keys:
        return rows.withColumn(name, row_no)
    non_null_keys = [key for key in hot_keys if key is not None]
    is_large = F.when(F.col(group_key).isNull(), None in hot_keys).otherwise(
        F.col(group_key).isin(non_null_keys)
    )
    numbered_large_df = _number_large_groups(
        rows.filter(is_large), group_key, order_by, name
    )
    return (
        rows.filter(~is_large).withColumn(name, row_no).unionByName(numbered_large_df)
    )


def number_by_position(
    rows: DataFrame, group_keys: Sequence[str], position_column: str, name: str
) -> DataFrame:
    """Number each group's rows from 1, ordered by an integer that is unique within the group, such as a line number.

    Position ranges split each group into blocks of bounded size, so no sampling or checkpointing is
    needed. The group columns must not be null.
    """
    block_keys = [*group_keys, "_block"]
    bucketed_df = rows.withColumn(
        "_block", F.expr(f"{position_column} DIV {POSITIONS_PER_BLOCK}")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("_block")
    )
    offsets_df = (
        bucketed_df.groupBy(*block_keys)
        .count()
        .select(*block_keys, (cumulative_count - F.col("count")).alias("_offset"))
    )
    numbered_df = bucketed_df.withColumn(
        name,
        F.row_number().over(Window.partitionBy(*block_keys).orderBy(position_column)),
    )
    return (
        numbered_df.join(offsets_df, block_keys)
        .withColumn(name, F.col("_offset") + F.col(name))
        .drop("_block", "_offset")
    )


def running_aggregate(
    rows: DataFrame,
    order_by: SortKeys,
    agg_fn: Callable[[str], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add a running sum, maximum or last non-null of ``value`` in ``order_by`` order, including the current row.

    Each range partition is aggregated separately, seeded with one row holding the aggregate of all earlier partitions.
    """
    indexed_df = _sort_with_partition_index(rows.withColumn(name, value), order_by)
    running_value = agg_fn(name).over(Window.partitionBy("_part").orderBy("_index"))
    partition_totals_df = (
        indexed_df.withColumn(name, running_value)
        .groupBy("_part")
        .agg(F.max_by(name, "_index").alias(name))
    )
    preceding_window = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows_df = partition_totals_df.select(
        "_part",
        F.lit(-1).alias("_index"),
        agg_fn(name).over(preceding_window).alias(name),
    )
    seeded_df = indexed_df.unionByName(seed_rows_df, allowMissingColumns=True)
    return (
        seeded_df.withColumn(name, running_value)
        .filter("_index >= 0")
        .drop("_part", "_index")
    )


def largest_id(table: DataFrame, mark: int | None = None) -> int | None:
    """Return the greater of the table's maximum id and the high-water ``mark``, or None if neither exists."""
    return table.agg(F.greatest(F.max("id"), F.lit(mark).cast("bigint"))).first()[0]


def assign_ids(
    batch: DataFrame,
    order_by: SortKeys,
    after: DataFrame,
    name: str = "id",
    mark: int | None = None,
) -> DataFrame:
    """Assign consecutive ids to a batch, continuing from the maximum ``id`` of the ``after`` table.

    Deleted ids above the current maximum are reused unless the highest of them is passed as the high-water ``mark``.
    """
    return number_rows(batch, order_by, name, first=(largest_id(after, mark) or 0) + 1)


def _sort_with_partition_index(rows: DataFrame, order_by: SortKeys) -> DataFrame:
    """Sort rows globally, adding the partition id ``_part`` and the row's ``_index`` within that partition.

    Range boundaries are sampled, so the result is checkpointed to keep it stable across multiple reads.
    """
    checkpointed_df = checkpoint_ordered(
        rows.orderBy(*order_by).withColumn("_index", F.monotonically_increasing_id())
    )
    return checkpointed_df.withColumns(
        {
            "_part": F.shiftright("_index", _COUNTER_BITS).cast("int"),
            "_index": F.col("_index").bitwiseAND(2**_COUNTER_BITS - 1),
        }
    )


def _number_large_groups(
    rows: DataFrame, group_key: str, order_by: SortKeys, name: str
) -> DataFrame:
    """Number the rows within at most P groups, where P is the shuffle partition count.

    Across P sorted partitions the groups form at most 2P contiguous runs, which bounds the broadcast size.
    """
    indexed_df = _sort_with_partition_index(rows, [group_key, *order_by]).withColumn(
        "_run", F.struct("_part", group_key)
    )
    runs_df = indexed_df.groupBy("_run").agg(
        F.max("_index").alias("last"), F.count("*").alias("rows")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(F.col("_run")[group_key]).orderBy("_run._part")
    )
    offsets_df = runs_df.select(
        "_run", (cumulative_count - F.col("last")).alias("_offset")
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "_run").withColumn(
        name, F.col("_index") + F.col("_offset")
    )
    return numbered_df.drop("_run", "_part", "_index", "_offset")
