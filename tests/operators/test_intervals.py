"""Test the interval operators against brute-force pairwise comparison."""

from datetime import datetime, timedelta
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from reelcare.operators import intervals
from reelcare.session import session_settings
from tests.brute_force import accept_in_id_order
from tests.support import assert_same_rows, counting_rows, make_df, collect_tuples

SCHEMA = "id bigint, owner bigint, start timestamp_ntz, end timestamp_ntz"


def at(hours: float) -> datetime:
    return datetime(1969, 12, 1) + timedelta(hours=hours)


def crowded() -> list[tuple]:
    rng = Random(2)
    starts = [rng.randrange(2400) / 2 for _ in range(500)]
    spans = [
        (at(start), at(start + rng.choice([0.5, 1, 3, 26, 26, 240])))
        for start in starts
    ]
    return [(key, rng.choice([1, 1, 2]), *span) for key, span in enumerate(spans)]


def sparse() -> list[tuple]:
    """Generate mostly short intervals with gaps between them; some end at midnight and a few span days."""
    rng = Random(3)
    spans = [
        (rng.randrange(2_000), rng.choice([*[1, 2, 3] * 10, 24, 30, 100]))
        for _ in range(600)
    ]
    return [
        (key, key % 3, at(start), at(start + hours))
        for key, (start, hours) in enumerate(spans)
    ]


def make_interval_chain(direction: int) -> list[tuple]:
    """Build a months-long chain where only adjacent intervals overlap, so the first decision cascades to the last."""
    return [
        (direction * step, 1, at(10 * step), at(10 * step + 15)) for step in range(400)
    ]


def make_mixed_length_intervals() -> list[tuple]:
    rng = Random(4)
    spans = [
        (rng.randrange(-(10**5), 10**5), 2 ** rng.randrange(22)) for _ in range(300)
    ]
    return [
        (key, key % 2, at(start), at(start + hours))
        for key, (start, hours) in enumerate(spans)
    ]


@pytest.mark.parametrize(
    "rows",
    [crowded(), make_mixed_length_intervals()],
    ids=["crowd", "an hour to centuries"],
)
def test_overlapping_pairs_appear_once(rows):
    expected = [
        (a[0], b[0], a[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
    ]
    assert_same_rows(intervals.overlapping_pairs(make_df(SCHEMA, rows)), expected)


def test_overlapping_pairs_limits_shuffle_for_long_intervals(spark):
    decade_end, late_start = at(87_660), at(87_000)
    rows = [(owner, owner, at(0), decade_end) for owner in range(100)] + [
        (-1, 7, late_start, at(90_000))
    ]
    with counting_rows(spark) as metrics:
        assert_same_rows(
            intervals.overlapping_pairs(make_df(SCHEMA, rows)),
            [(-1, 7, 7, late_start, decade_end)],
        )
    assert metrics["shuffled"] < 40 * len(rows)


def test_gaps_ignore_nested_duplicate_and_adjacent_intervals():
    hours = [
        (8, 12),
        (9, 10),
        (9, 10),
        (12, 13),
        (15, 24),
        (25, 26),
        (30, 58),
        (50, 51),
        (59, 60),
        (100, 101),
    ]
    rows = [(key, 1, at(start), at(end)) for key, (start, end) in enumerate(hours)] + [
        (99, 2, at(13), at(14))
    ]
    expected = [
        (1, at(start), at(end))
        for start, end in [(13, 15), (24, 25), (26, 30), (58, 59)]
    ]
    assert_same_rows(intervals.gaps_within_days(make_df(SCHEMA, rows)), expected)


def test_gaps_match_sweep_line_per_owner():
    rows = sparse()
    max_end_by_owner = {}
    expected = []
    for _, owner, start, end in sorted(rows, key=lambda row: row[2]):
        gap_start = max_end_by_owner.get(owner, start)
        if gap_start < start and gap_start.date() == start.date():
            expected.append((owner, gap_start, start))
        max_end_by_owner[owner] = max(gap_start, end)
    assert len(expected) > 50
    assert_same_rows(intervals.gaps_within_days(make_df(SCHEMA, rows)), expected)


def test_gaps_and_overlap_resolution_limit_shuffle_for_long_intervals(spark):
    hours = [
        (0, 87_660),
        (50_000, 50_001),
        (50_003, 50_004),
        (87_662, 87_663),
        (100, 87_000),
    ]
    rows = [
        (10 * owner + key, owner, *map(at, span))
        for owner in range(40)
        for key, span in enumerate(hours)
    ]
    with counting_rows(spark) as gap_metrics:
        gaps_df = intervals.gaps_within_days(make_df(SCHEMA, rows))
        assert_same_rows(
            gaps_df, [(owner, at(87_660), at(87_662)) for owner in range(40)]
        )
    with counting_rows(spark) as resolution_metrics:
        assert_same_rows(
            intervals.resolve_overlaps_by_id(make_df(SCHEMA, rows)),
            accept_in_id_order(rows),
        )
    assert gap_metrics["shuffled"] < 6 * len(rows) and resolution_metrics[
        "shuffled"
    ] < 60 * len(rows)


@pytest.mark.parametrize(
    "rows, few",
    [
        (crowded(), 0),
        (make_interval_chain(1), 0),
        (make_interval_chain(-1), 1000),
        (make_mixed_length_intervals(), 0),
        (sparse(), 1000),
    ],
    ids=["crowd", "on", "back", "an hour to centuries", "sparse"],
)
def test_overlaps_are_resolved_in_id_order(spark, monkeypatch, rows, few):
    monkeypatch.setattr(intervals, "FEW_INTERVALS", few)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            intervals.resolve_overlaps_by_id(make_df(SCHEMA, rows)),
            accept_in_id_order(rows),
        )


def test_non_overlapping_intervals_are_not_scanned():
    rows = [(key, 1, at(2 * key), at(2 * key + 2)) for key in range(100)] + [
        (100, 1, at(23), at(25))
    ]
    with patch.object(
        intervals, "_decide_stretches", wraps=intervals._decide_stretches
    ) as scan_spy:
        assert_same_rows(
            intervals.resolve_overlaps_by_id(make_df(SCHEMA, rows)),
            accept_in_id_order(rows),
        )
    assert sorted(collect_tuples(scan_spy.call_args_list[0].args[0], "id")) == [
        (11,),
        (12,),
        (100,),
    ]


def test_daily_coverage_splits_at_midnight_and_counts_overlaps_once():
    hours = [(8, 12), (9, 10), (9, 10), (11, 13.5), (23, 49), (70, 72)]
    rows = [(key, 1, at(start), at(end)) for key, (start, end) in enumerate(hours)]
    coverage_df = intervals.daily_coverage(make_df(SCHEMA, rows))
    expected_days = [(8, 24, 5, 390.0), (24, 48, 1, 1440.0), (48, 72, 2, 180.0)]
    assert_same_rows(
        coverage_df,
        [
            (1, at(start).date(), at(start), at(end), *counts)
            for start, end, *counts in expected_days
        ],
    )
