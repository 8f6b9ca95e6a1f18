"""Interleave sources in proportion to their target weights, without rounding the weights.

Tasks compute ranges of the schedule in parallel using ``pfair``, and each document is joined to its slot by its rank
within its source. The schedule only tracks distinct weights. Their number is bounded by the number of weights supplied
or, by default, the number of distinct source sizes, which is less than the square root of twice the row count.
"""

from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcare.llm.identity import flatten_doc_struct
from reelcare.llm.pfair import Schedule
from reelcare.plans.scratch import materialize
from reelcare.plans.sizing import get_shuffle_partitions

BUCKETS_PER_PARTITION = 8
# Minimum slot range per scheduling task, and the maximum number of slots a task holds in memory at once.
RANGE_SLOTS = 1 << 16
_SCHEDULE_COLUMNS = ["slot", "lane", "member", "block", "release", "deadline"]

Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    smoothing: float = 0.7,
    block_size: int = 8,
    max_epochs: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a training stream with every document at least once, matching the ``source`` weights in every prefix.

    Adds the source's ``weight``, the ``epoch`` of this document occurrence, its block's ``release``, ``deadline`` and
    ``slot``, and its ``position`` in the stream. A block is ``block_size`` documents from one source, shuffled by id
    hash. Every source, however low its weight, deviates from its target share by less than one block. The stream ends
    with the block that completes the last source's first epoch. Sources repeat as often as their weights require, so
    positions are contiguous. A source smaller than a block repeats within it, so use ``block_size=1`` for a long tail.

    If ``max_epochs`` is set, weights that would exceed it are first capped, and the renormalised weights are
    scheduled and reported. A source's final blocks may then be partial or empty.

    By default, a source with ``n`` rows has weight ``n ** smoothing``. If ``weights`` is given, sources with a missing
    or zero weight are excluded. Deadline ties go to the lower-weight source. Null is treated as a regular source.
    Every row counts as a document, regardless of its text. Rows with duplicate or null ids are ordered by a hash of
    all columns, so the order is deterministic except among identical rows.
    """
    valid_weights = all(
        0 <= weight < float("inf") for weight in (weights or {}).values()
    )
    if (
        block_size < 1
        or (max_epochs is not None and max_epochs < 1)
        or not valid_weights
    ):
        raise ValueError(
            "block_size and max_epochs must be positive, and weights finite and not negative"
        )
    spark = docs.sparkSession
    row_hash = F.xxhash64(F.struct("*").cast("string"), F.lit(seed))
    rows = docs.select(
        F.struct("*").alias("doc"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.when(F.col("doc_id").isNull(), row_hash)
        .otherwise(F.xxhash64("doc_id", F.lit(seed)))
        .alias("draw"),
        row_hash.alias("content"),
    )
    sources = _compute_source_weights(rows, weights, smoothing, block_size, max_epochs)
    lanes = sorted(
        sources.groupBy("target").agg(F.count("*"), F.max("needed")).collect()
    )
    # Parse each weight from its decimal string so that 0.1 is exactly 1/10.
    schedule = Schedule(
        [Fraction(str(target)) for target, _, _ in lanes],
        [n_sources for _, n_sources, _ in lanes],
    )
    horizon = max(
        (
            schedule.deadline(lane, n_blocks - 1)
            for lane, (_, _, n_blocks) in enumerate(lanes)
        ),
        default=0,
    )
    lane_weights = [
        (lane, target, schedule.weight(lane))
        for lane, (target, _, _) in enumerate(lanes)
    ]
    sources = sources.join(
        _build_broadcast_lookup(
            spark, "lane bigint, target double, weight double", lane_weights
        ),
        "target",
    )
    sources = materialize(
        _rank_within_groups(
            sources.withColumn("draw", F.xxhash64("origin")), "lane", "origin", "member"
        )
    )
    positions = _expand_schedule(
        materialize(_build_schedule_df(spark, schedule, horizon)), sources, block_size
    )
    # The positions table grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    scheduled = _rank_within_groups(rows, "origin", "content", "rank").join(
        positions.hint("shuffle_hash"), ["origin", "rank"]
    )
    added_cols = ("weight", "epoch", "release", "deadline", "slot", "position")
    return flatten_doc_struct(scheduled, {name: F.col(name) for name in added_cols})


def _compute_source_weights(
    rows: DataFrame,
    weights: Weights | None,
    smoothing: float,
    block_size: int,
    max_epochs: int | None,
) -> DataFrame:
    """Return each source's ``size``, ``target`` weight, blocks per epoch (``needed``) and row limit (``allowed``)."""
    sources = rows.groupBy("origin").agg(F.count("*").alias("size"))
    if weights is None:
        sources = sources.withColumn("target", F.pow("size", smoothing))
    else:
        positive_weights = [
            (name, float(value)) for name, value in weights.items() if value > 0
        ]
        weight_lookup = _build_broadcast_lookup(
            rows.sparkSession, "name string, target double", positive_weights
        )
        sources = sources.join(weight_lookup, F.expr("origin.source <=> name")).drop(
            "name"
        )
    blocks_per_epoch = F.ceil(F.col("size") / block_size)
    max_rows = F.col("size") * F.lit(max_epochs).cast("bigint")
    sources = materialize(
        sources.withColumns({"needed": blocks_per_epoch, "allowed": max_rows})
    )
    if max_epochs is None:
        return sources
    max_epoch_length = (
        sources.agg(F.max(F.col("needed") / F.col("target"))).first()[0] or 1.0
    )
    max_blocks = F.ceil(F.col("allowed") / block_size)
    exceeds_limit = max_blocks / F.col("target") < max_epoch_length
    return sources.withColumn(
        "target",
        F.when(exceeds_limit, max_blocks / max_epoch_length).otherwise(F.col("target")),
    )


def _build_schedule_df(
    spark: SparkSession, schedule: Schedule, horizon: int
) -> DataFrame:
    """Build a DataFrame with one row for each of the first ``horizon`` slots."""
    slots_per_task = max(RANGE_SLOTS, -(-horizon // get_shuffle_partitions(spark)))

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            slots = schedule.slots(start, min(start + slots_per_task, horizon))
            while chunk := list(islice(slots, RANGE_SLOTS)):
                yield pa.record_batch(dict(zip(_SCHEDULE_COLUMNS, zip(*chunk))))

    range_starts = spark.range(
        0, horizon, slots_per_task, numPartitions=max(-(-horizon // slots_per_task), 1)
    )
    return range_starts.mapInArrow(
        generate_slots, ", ".join(f"{name} bigint" for name in _SCHEDULE_COLUMNS)
    )


def _expand_schedule(
    schedule_df: DataFrame, sources: DataFrame, block_size: int
) -> DataFrame:
    """Return each stream ``position`` with its document ``rank`` and ``epoch``, until all sources finish one epoch."""
    blocks = schedule_df.join(sources, ["lane", "member"])
    last_slot = blocks.where("block = needed - 1").agg(F.max("slot")).first()[0]
    return (
        blocks.where(F.col("slot") <= F.lit(last_slot))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(block_size - 1))))
        .selectExpr(
            "*",
            f"block * {block_size} + offset AS use",
            f"slot * {block_size} + offset AS position",
        )
        .where("allowed IS NULL OR use < allowed")
        .selectExpr("*", "use % size AS rank", "use DIV size AS epoch")
    )


def _rank_within_groups(
    rows: DataFrame, group_col: str, tie_breaker: str, name: str
) -> DataFrame:
    """Add a zero-based rank per group, ordered by ``draw``. Bucketing on its high bits splits large groups evenly."""
    bucket_bits = (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    keys = [group_col, "bucket"]
    rows = rows.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("bucket")
    ) - F.col("count")
    buckets = rows.groupBy(*keys).count().select(*keys, bucket_offset.alias("before"))
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("draw", tie_breaker)) - 1
    )
    ranked = rows.withColumn(name, rank_in_bucket).join(buckets, keys)
    return ranked.withColumn(name, F.col("before") + F.col(name)).drop(
        "bucket", "before"
    )


def _build_broadcast_lookup(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a broadcast lookup table for the user-supplied or distinct weights."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return F.broadcast(spark.createDataFrame(table, schema))
