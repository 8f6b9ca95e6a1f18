"""Overlap detection, conflict resolution and coverage for each owner's time intervals.

An interval is a row of non-null ``id``, ``owner``, ``start`` and ``end``. Timestamps are timezone-naive,
and intervals are half-open with ``start < end``. Work is partitioned by owner and time window to avoid
skew from a single busy owner. Only ``daily_coverage``, which reports every day, generates a row per day.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.functions.times import SECONDS_PER_DAY, micros_since_epoch
from reelcare.operators.joins import flag_match, join_derived, union_all
from reelcare.operators.tiles import tiled_join
from reelcare.plans.scratch import materialize

INITIAL_WINDOW_DAYS = 8
WINDOW_GROWTH_FACTOR = 8
# At or below this many undecided intervals, finish with a single time window per owner.
FEW_INTERVALS = 50_000
_ALL_TIME_DAYS = 2**24
_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
_ACCEPTED, _UNDECIDED, _REFUSED = range(3)
_SPAN_COLUMNS = ["owner", "start", "end"]


def overlapping_pairs(intervals: DataFrame) -> DataFrame:
    """Return each owner's overlapping pairs once: ``id1 < id2``, ``owner``, and the overlap's ``start`` and ``end``."""
    return _join_starting_within(intervals, intervals, ["owner"]).selectExpr(
        "least(a.id, b.id) AS id1",
        "greatest(a.id, b.id) AS id2",
        "owner",
        "b.start",
        "least(a.end, b.end) AS end",
    )


def gaps_within_days(intervals: DataFrame) -> DataFrame:
    """Return the gaps between an owner's intervals, limited to gaps that start and end on the same date."""
    starts_df = _bucket_by_start_day(intervals.select(_SPAN_COLUMNS)).filter(
        "end IS NOT NULL"
    )
    starts_df = starts_df.groupBy("owner", "day", "start").agg(
        F.max("end").alias("end")
    )
    preceding_window = (
        Window.partitionBy("owner", "day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = starts_df.select(
        "owner", F.max("end").over(preceding_window).alias("busy_until"), "start"
    )
    return gaps_df.filter("busy_until < start").toDF("owner", "start", "end")


def daily_coverage(intervals: DataFrame) -> DataFrame:
    """Return the first ``start``, last ``end``, ``parts`` and covered ``minutes`` per ``owner`` and occupied ``day``.

    Intervals are split at midnight, and overlapping time is counted once.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    clipped_bounds = {
        "start": F.greatest("start", midnight),
        "end": F.least("end", midnight + F.expr("INTERVAL 1 DAY")),
    }
    segments_df = (
        _explode_days(intervals).withColumns(clipped_bounds).filter("start < end")
    )
    starts_df = segments_df.groupBy("owner", "day", "start").agg(
        F.max("end").alias("end"), F.count("*").alias("parts")
    )
    preceding_window = (
        Window.partitionBy("owner", "day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_df = starts_df.withColumn(
        "fresh_from",
        F.least("end", F.greatest("start", F.max("end").over(preceding_window))),
    )
    incremental_micros = micros_since_epoch(F.col("end")) - micros_since_epoch(
        F.col("fresh_from")
    )
    return starts_df.groupBy("owner", "day").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("parts").alias("parts"),
        (F.sum(incremental_micros) / 60_000_000).alias("minutes"),
    )


def resolve_overlaps_by_id(intervals: DataFrame) -> DataFrame:
    """Greedily accept intervals in id order, rejecting any that overlap an accepted interval of the same owner.

    Returns ``id``, ``owner``, ``accepted`` and ``blocked_by``, the lowest accepted id that overlaps a rejected
    interval. Intervals with no overlap are accepted using a window function; only the rest are scanned.
    Rejected intervals are joined only to accepted ones, never to each other.
    """
    flagged_df = materialize(
        join_derived(intervals, _overlapping_spans(intervals), _SPAN_COLUMNS, "left")
    )
    overlapping_df = flagged_df.filter("contested").select("id", *_SPAN_COLUMNS)
    resolved_df = materialize(
        flag_match(
            overlapping_df, _accepted_ids(overlapping_df), {"id": "id"}, "stands"
        )
    )
    conflicts_df = _join_starting_within(
        resolved_df,
        resolved_df.withColumn("stands", ~F.col("stands")),
        ["owner", "stands"],
    )
    rejected_df = (
        conflicts_df.selectExpr(
            "IF(stands, b.id, a.id) AS id", "owner", "IF(stands, a.id, b.id) AS holder"
        )
        .groupBy("id", "owner")
        .agg(F.min("holder").alias("holder"))
    )
    accepted_dfs = (
        df.select("id", "owner")
        for df in (flagged_df.filter("contested IS NULL"), resolved_df.filter("stands"))
    )
    outcomes_df = union_all([rejected_df, *accepted_dfs], fill_missing=True)
    return outcomes_df.selectExpr(
        "id", "owner", "holder IS NULL AS accepted", "holder AS blocked_by"
    )


def _join_starting_within(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Range join each left interval ``a`` to every right interval ``b`` that has the same keys and starts within it.

    If the starts are equal, ``a`` must have the lower id. Each left interval uses the largest bucket width (1, 8, 64,
    ... days) not exceeding its length, so it spans at most nine buckets. A pair matches only in the bucket of ``a``
    that contains the start of ``b``.
    """

    def to_bucket(time_column: str) -> Column:
        return F.expr(f"shiftright(unix_date(date({time_column})), width_bits)")

    join_keys = [*keys, "width_bits", "bucket"]
    octal_digits = F.length(F.conv(F.date_diff("end", "start") + 1, 10, 8))
    left_buckets_df = left.withColumn("width_bits", 3 * (octal_digits - 1))
    left_buckets_df = left_buckets_df.withColumn(
        "bucket", F.explode(F.sequence(to_bucket("start"), to_bucket("end")))
    )
    right_buckets_df = right.withColumn("width_bits", F.lit(0)).withColumn(
        "bucket", to_bucket("start")
    )
    wide_buckets_df = materialize(
        left_buckets_df.filter("width_bits > 0").select(join_keys).distinct()
    )
    if widths := [
        bits for (bits,) in wide_buckets_df.select("width_bits").distinct().collect()
    ]:
        replicated_df = right.withColumn(
            "width_bits", F.explode(F.lit(widths))
        ).withColumn("bucket", to_bucket("start"))
        right_buckets_df = right_buckets_df.unionByName(
            replicated_df.join(wide_buckets_df, join_keys, "left_semi")
        )
    overlap_condition = F.expr(
        "(a.start < b.start OR a.start = b.start AND a.id < b.id) AND b.start < a.end"
    )
    return tiled_join(left_buckets_df, right_buckets_df, join_keys, overlap_condition)


def _overlapping_spans(intervals: DataFrame) -> DataFrame:
    """Return the distinct owner, start and end of intervals that overlap another, with ``contested`` set to true."""
    day_window = Window.partitionBy("owner", "day").orderBy("start", "end")
    max_prior_end = F.max("end").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (
        (F.col("count") > 1)
        | (max_prior_end > F.col("start"))
        | (F.lead("start").over(day_window) < F.col("end"))
    )
    spans_df = _bucket_by_start_day(intervals.groupBy(*_SPAN_COLUMNS).count()).select(
        *_SPAN_COLUMNS, has_overlap.alias("contested")
    )
    return spans_df.filter("contested AND start < end")


def _bucket_by_start_day(intervals: DataFrame) -> DataFrame:
    """Bucket intervals by start ``day``, adding up to two sentinel rows per bucket that summarise all other days.

    One has a null start and the latest end from earlier days, if that extends into this day. The other has a null end
    and the next start after this day, if this day's intervals extend past it. The per-owner window is bounded by the
    number of calendar days.
    """
    dated_df = intervals.withColumn("day", F.expr("date(start)"))
    owner_window = Window.partitionBy("owner").orderBy("day")
    day_bounds_df = dated_df.groupBy("owner", "day").agg(
        F.min("start").alias("opens"), F.max("end").alias("closes")
    )
    max_prior_end = F.max("closes").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    day_bounds_df = day_bounds_df.withColumns(
        {"carried": max_prior_end, "following": F.lead("opens").over(owner_window)}
    )
    candidates_df = day_bounds_df.selectExpr(
        "owner",
        "day",
        "closes",
        "stack(2, NULL, carried, following, NULL) AS (start, end)",
    )
    sentinels_df = candidates_df.filter("date(end) >= day OR start < closes").drop(
        "closes"
    )
    return dated_df.unionByName(sentinels_df, allowMissingColumns=True)


def _explode_days(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``day`` from its start date through its end date."""
    return intervals.withColumn(
        "day",
        F.explode(F.sequence(F.col("start").cast("date"), F.col("end").cast("date"))),
    )


def _accepted_ids(intervals: DataFrame) -> DataFrame:
    """Find accepted ids by resolving each owner's time windows independently, retrying the rest with wider windows.

    Only intervals that cross a window boundary, and those that depend on them, need a retry. Identical intervals
    are deduplicated before the scan, since only the lowest id can be accepted. Windows are at least as long as the
    mean interval, so on average an interval spans only a few of them.
    """
    bounds = [micros_since_epoch(F.col(name)).alias(name) for name in ("start", "end")]
    undecided_df = intervals.groupBy("owner", *bounds).agg(F.min("id").alias("id"))
    mean_days = (
        undecided_df.agg(
            F.ceil(F.avg(F.expr("end - start")) / _MICROS_PER_DAY)
        ).first()[0]
        or 0
    )
    accepted_dfs = []
    window_days = max(INITIAL_WINDOW_DAYS, mean_days)
    while True:
        decisions_df = materialize(_decide_stretches(undecided_df, window_days))
        accepted_dfs.append(
            decisions_df.filter(F.col("verdict") == _ACCEPTED).select("id")
        )
        undecided_count = decisions_df.filter(F.col("verdict") == _UNDECIDED).count()
        if undecided_count == 0:
            return union_all(accepted_dfs)
        combined_df = decisions_df.groupBy("owner", "start", "end", "id").agg(
            F.max("verdict").alias("verdict")
        )
        undecided_df = combined_df.filter(F.col("verdict") == _UNDECIDED).drop(
            "verdict"
        )
        window_days = (
            _ALL_TIME_DAYS
            if undecided_count <= FEW_INTERVALS
            else min(window_days * WINDOW_GROWTH_FACTOR, _ALL_TIME_DAYS)
        )


def _decide_stretches(intervals: DataFrame, days: int) -> DataFrame:
    origin = -_ALL_TIME_DAYS // 2 * _MICROS_PER_DAY
    width = days * _MICROS_PER_DAY
    first_window = F.expr(f"(start - {origin}) DIV {width}")
    last_window = F.expr(f"(end - 1 - {origin}) DIV {width}")
    windowed_df = intervals.withColumn(
        "inside", first_window == last_window
    ).withColumn("stretch", F.explode(F.sequence(first_window, last_window)))
    sorted_df = windowed_df.repartition("owner", "stretch").sortWithinPartitions(
        "owner", "stretch", "id"
    )
    return sorted_df.mapInArrow(
        _scan_windows,
        "owner bigint, start bigint, end bigint, id bigint, verdict tinyint",
    )


def _scan_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Classify intervals by streaming over sorted time windows, keeping only accepted and undecided ranges as state."""
    current_key = None
    accepted = _IntervalSet()
    undecided = _IntervalSet()
    for batch in batches:
        decisions = []
        columns = (
            batch[name].to_numpy(False).tolist()
            for name in ("owner", "stretch", "start", "end", "inside")
        )
        for owner, window_id, start, end, within_window in zip(*columns):
            if (owner, window_id) != current_key:
                current_key = (owner, window_id)
                accepted = _IntervalSet()
                undecided = _IntervalSet()
            if accepted.overlaps(start, end):
                decisions.append(_REFUSED)
            elif within_window and not undecided.overlaps(start, end):
                decisions.append(_ACCEPTED)
                accepted.add(start, end)
            else:
                decisions.append(_UNDECIDED)
                undecided.add(start, end)
        yield batch.select(["owner", "start", "end", "id"]).append_column(
            "verdict", pa.array(decisions, pa.int8())
        )


class _IntervalSet:
    """A union of half-open intervals, stored as sorted, disjoint ranges."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def overlaps(self, start: int, end: int) -> bool:
        return bisect_right(self.ends, start) < bisect_left(self.starts, end)

    def add(self, start: int, end: int) -> None:
        merge_slice = slice(
            bisect_left(self.ends, start), bisect_right(self.starts, end)
        )
        self.starts[merge_slice] = [min([start, *self.starts[merge_slice]])]
        self.ends[merge_slice] = [max([end, *self.ends[merge_slice]])]


# Pickle the scan function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
