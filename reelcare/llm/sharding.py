"""Size-balanced sharding that co-locates identical texts, using minimax contiguous partitioning in Spark SQL.

Groups of identical texts get contiguous byte ranges in hash order. A binary search finds the smallest shard capacity
at which greedy packing fits all groups, and that packing determines the cut points.

Greedy packing is sequential, but it only inspects the groups near its cuts. The search therefore runs on those alone
and treats all other bytes as splittable. This relaxation can only underestimate the capacity, so once the cuts
converge with all nearby groups included, the capacity and cuts match those of a search over every group exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelcare.llm.blocks import to_utf8_bytes
from reelcare.llm.expressions import bisect, let
from reelcare.llm.identity import flatten_doc_struct
from reelcare.plans.scratch import materialize, release
from reelcare.plans.sizing import get_shuffle_partitions

# A group is near a cut if it is within this multiple of its own size. Each such group increases the distance to the
# next by a fixed factor, so a cut has at most about 2 * REACH * ln(bytes) nearby groups, and 2 * REACH on average.
REACH = 64
BUCKETS_PER_PARTITION = 8


def shard_documents(
    docs: DataFrame,
    shards: int,
    *,
    together: str = "text",
    overhead: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (0-based row number in the shard).

    The size is the text's UTF-8 length plus ``overhead``. Identical texts share a shard and get consecutive slots. The
    cuts minimise the largest shard for the given group order. Shard sizes differ by at most the largest group, and no
    shard is empty unless there are fewer groups than shards. A group that exceeds the capacity, such as a very long
    text or a third of all rows, gets its own shard without affecting the balance of the others.

    ``together`` selects a different grouping column, such as a site or a near-duplicate cluster.
    Nulls are treated as empty texts. Duplicate rows are kept; rows with the same id, text and group are adjacent.
    The result depends only on the rows and the ``seed``, not on input order or partitioning.
    """
    if shards < 1 or overhead < 1:
        raise ValueError("shards and overhead must be positive")
    bucket_bits = (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    hashed_docs = docs.select(
        F.struct("*").alias("doc"),
        (F.length(to_utf8_bytes()).cast("bigint") + overhead).alias("size"),
        F.xxhash64(to_utf8_bytes(together), F.lit(seed)).alias("group"),
        F.xxhash64("doc_id", to_utf8_bytes(), F.lit(seed)).alias("draw"),
    ).withColumn("part", F.shiftright("draw", 64 - bucket_bits))
    # Salt with the leading bits of the row hash so that a large group's parts are numbered in parallel.
    parts = materialize(
        hashed_docs.groupBy("group", "part").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
    )
    total = parts.agg(F.sum("bytes")).first()[0] or 0
    groups = materialize(_compute_group_offsets(parts, total // shards, bucket_bits))
    first_slots = _assign_first_slots(parts, groups, minimax_cuts(groups, shards))
    index_in_part = (
        F.row_number().over(Window.partitionBy("group", "part").orderBy("draw")) - 1
    )
    assigned = hashed_docs.withColumn("in_part", index_in_part).join(
        first_slots, ["group", "part"]
    )
    return flatten_doc_struct(
        assigned,
        {
            "size": F.col("size"),
            "shard": F.col("shard"),
            "slot": F.expr("first_slot + in_part"),
        },
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``shard_documents`` to a new folder and return the ``rows`` and ``bytes`` written per shard.

    Each shard is a folder of Parquet files, with file names and rows in slot order. Large shards span multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(folder)
    return written.groupBy("shard").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Return each shard's start offset, given groups whose ``start`` to ``end`` ranges are contiguous from 0."""
    spans = groups.select("start", "end")
    total, largest = spans.agg(F.max("end"), F.max(F.expr("end - start"))).first()
    if total is None:
        return [0] * shards
    cuts = [total * shard // shards for shard in range(shards)]
    boundary_groups = materialize(spans.filter(_is_near_cut(cuts)))
    while (new_cuts := _search(boundary_groups, shards, total, largest)) != cuts:
        cuts, previous_groups = new_cuts, boundary_groups
        boundary_groups = materialize(
            previous_groups.union(spans.filter(_is_near_cut(cuts))).distinct()
        )
        release(previous_groups)
    release(boundary_groups)
    return cuts


def _compute_group_offsets(
    parts: DataFrame, mean_shard_bytes: int, bucket_bits: int
) -> DataFrame:
    """Compute each group's ``start`` and ``end`` byte offsets and ``first_row`` with a hash-bucketed prefix sum.

    Groups larger than the mean shard size come first so that they do not leave a preceding shard underfilled.
    """
    groups = parts.groupBy("group").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    bucket = F.when(F.col("bytes") > mean_shard_bytes, -1).otherwise(
        F.shiftrightunsigned("group", 64 - bucket_bits)
    )
    groups = groups.withColumn("bucket", bucket)
    global_window = Window.orderBy("bucket")
    bucket_window = Window.partitionBy("bucket").orderBy("group")
    buckets = groups.groupBy("bucket").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    offsets = buckets.select(
        "bucket",
        *(
            _exclusive_prefix_sum(name, global_window).alias(f"earlier_{name}")
            for name in ("bytes", "rows")
        ),
    )
    group_offsets = groups.join(F.broadcast(offsets), "bucket").select(
        "group",
        "bytes",
        (F.col("earlier_bytes") + _exclusive_prefix_sum("bytes", bucket_window)).alias(
            "start"
        ),
        (F.col("earlier_rows") + _exclusive_prefix_sum("rows", bucket_window)).alias(
            "first_row"
        ),
    )
    return group_offsets.selectExpr(
        "group", "start", "start + bytes AS end", "first_row"
    )


def _search(whole: DataFrame, shards: int, total: int, largest: int) -> list[int]:
    """Return shard start offsets at the minimum feasible capacity, treating only groups in ``whole`` as indivisible."""
    boundaries = whole.agg(
        *(
            F.sort_array(F.collect_list(edge)).alias(f"{edge}s")
            for edge in ("start", "end")
        )
    )
    shard_numbers = F.sequence(F.lit(1), F.lit(shards))
    zero = F.lit(0).cast("bigint")
    steps = total.bit_length()

    def find_group_bounds(offset: Column) -> Column:
        """Return the start and end of the group containing ``offset``, or that single byte's range if there is none."""

        def get_bounds(index: Column) -> Column:
            start = F.get("starts", index)
            end = F.get("ends", index)
            return F.when(end > offset, F.array(start, end)).otherwise(
                F.array(offset, offset + 1)
            )

        return let(_binary_search_floor(F.col("starts"), offset, steps), get_bounds)

    def find_shard_end(start: Column, capacity: Column) -> Column:
        """Return the start of the first group that does not fit, or its end if the shard would otherwise be empty."""
        end = let(
            find_group_bounds(start + capacity),
            lambda group: F.when(group[0] > start, group[0]).otherwise(group[1]),
        )
        return F.least(end, F.lit(total))

    def is_feasible(capacity: Column) -> Column:
        return (
            F.aggregate(
                shard_numbers, zero, lambda start, _: find_shard_end(start, capacity)
            )
            == total
        )

    def append_next_cut(cuts: Column, _: Column) -> Column:
        return F.array_append(
            cuts, find_shard_end(F.element_at(cuts, -1), F.col("capacity"))
        )

    def rebalance_cut(later_cuts: Column, cut: Column) -> Column:
        """Move a cut earlier, within capacity, if greedy packing left the trailing shards underfilled or empty."""
        max_cut = find_group_bounds(
            later_cuts[0] - F.greatest(F.col("capacity") - largest, F.lit(1))
        )[0]
        return F.array_prepend(later_cuts, F.greatest(F.least(cut, max_cut), zero))

    with_capacity = boundaries.withColumn(
        "capacity", bisect(F.lit(1), F.lit(total), is_feasible, steps)
    )
    greedy_cuts = F.aggregate(
        F.slice(shard_numbers, 1, shards - 1), F.array(zero), append_next_cut
    )
    return with_capacity.select(
        F.aggregate(F.reverse(greedy_cuts), F.array(zero + total), rebalance_cut)
    ).first()[0][:-1]


def _assign_first_slots(
    parts: DataFrame, groups: DataFrame, cuts: Sequence[int]
) -> DataFrame:
    """Assign a ``shard`` and ``first_slot`` to each part of each group."""
    groups = groups.withColumn(
        "shard",
        _binary_search_floor(
            _array_literal(cuts), F.col("start"), len(cuts).bit_length()
        ),
    )
    shards = groups.groupBy("shard").agg(F.min("first_row").alias("shard_row"))
    groups = groups.join(F.broadcast(shards), "shard").selectExpr(
        "group", "shard", "first_row - shard_row AS slot"
    )
    first_slot = F.col("slot") + _exclusive_prefix_sum(
        "rows", Window.partitionBy("group").orderBy("part")
    )
    return parts.join(groups, "group").select(
        "group", "part", "shard", first_slot.alias("first_slot")
    )


def _is_near_cut(cuts: Sequence[int]) -> Column:
    cuts_array = _array_literal(cuts)
    max_distance = F.expr(f"(end - start) * {REACH}")
    candidate_cut = F.get(
        cuts_array,
        _binary_search_floor(
            cuts_array, F.col("end") + max_distance, len(cuts).bit_length()
        ),
    )
    return candidate_cut >= F.col("start") - max_distance


def _binary_search_floor(sorted_array: Column, limit: Column, steps: int) -> Column:
    """Return the index of the last element that is at most ``limit``, or -1 if there is none."""
    return (
        bisect(
            F.lit(0),
            F.size(sorted_array),
            lambda i: F.get(sorted_array, i) > limit,
            steps,
        )
        - 1
    ).cast("int")


def _exclusive_prefix_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(window) - F.col(name)


def _array_literal(offsets: Sequence[int]) -> Column:
    """Encode any number of offsets as a single literal that the optimiser constant-folds into an array."""
    return F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
