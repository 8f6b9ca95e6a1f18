"""Test distributed row numbering against enumerating a sorted list."""

import operator
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from reelcare.operators import grids, numbering
from reelcare.session import session_settings
from tests.support import assert_same_rows, make_df, collect_tuples

SCHEMA = "id bigint, team string, score int"
_rng = Random(0)
_TEAMS = ["hot"] * 45 + [None] * 27 + [f"t{number}" for number in range(9)]
ROWS = [
    (key, _rng.choice(_TEAMS), _rng.choice([1, 1, 1, 2, 3, None])) for key in range(400)
]


def best_first(row):
    return row[2] is None, -(row[2] or 0), row[0]


def number_rows_per_team(rows, sort_key):
    by_team = groupby(
        sorted(rows, key=lambda row: (str(row[1]), sort_key(row))),
        key=lambda row: row[1],
    )
    return [
        (*row, number)
        for _, team_rows in by_team
        for number, row in enumerate(team_rows, 1)
    ]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("partitions", [1, 7])
def test_rows_are_numbered_and_returned_in_order(partitions):
    numbered_df = numbering.number_rows(
        make_df(SCHEMA, ROWS).repartition(partitions),
        [F.desc("score"), "id"],
        first=2**40,
    )
    assert collect_tuples(numbered_df) == [
        (*row, number) for number, row in enumerate(sorted(ROWS, key=best_first), 2**40)
    ]


@pytest.mark.parametrize("small_group_rows", [0, 50, 1000])
def test_group_numbering_is_independent_of_split_threshold(
    monkeypatch, small_group_rows
):
    monkeypatch.setattr(numbering, "SMALL_GROUP_ROWS", small_group_rows)
    numbered_df = numbering.number_within(
        make_df(SCHEMA, ROWS), "team", [F.desc("score"), "id"]
    )
    assert_same_rows(numbered_df, number_rows_per_team(ROWS, best_first))


def test_skewed_group_is_split_across_partitions(monkeypatch):
    monkeypatch.setattr(numbering, "SMALL_GROUP_ROWS", 50)
    numbered_df = numbering.number_within(make_df(SCHEMA, ROWS), "team", ["id"])
    assert (
        max(
            row_count
            for _, row_count in collect_tuples(
                numbered_df.groupBy(F.spark_partition_id()).agg(F.count("row_no"))
            )
        )
        < 100
    )


def test_numbering_by_position_continues_across_blocks(monkeypatch):
    monkeypatch.setattr(numbering, "POSITIONS_PER_BLOCK", 16)
    rows = [row for row in ROWS if row[1]]
    numbered_df = numbering.number_by_position(
        make_df(SCHEMA, rows), ["team"], "id", "number"
    )
    assert_same_rows(
        numbered_df.select("id", "team", "score", "number"),
        number_rows_per_team(rows, lambda row: row[0]),
    )


def test_top_rows_globally_and_per_group():
    df = make_df(SCHEMA, ROWS)
    order_by = [F.desc("score"), "id"]
    ranked_rows = [
        (*row, number) for number, row in enumerate(sorted(ROWS, key=best_first), 1)
    ]
    assert collect_tuples(numbering.top_rows(df, order_by, 3)) == ranked_rows[:3]
    assert collect_tuples(numbering.top_rows(df, order_by, None)) == ranked_rows
    top_three_per_team = [
        row for row in number_rows_per_team(ROWS, best_first) if row[-1] <= 3
    ]
    assert_same_rows(
        numbering.top_per_group(df, ["team"], order_by, 3), top_three_per_team
    )


@pytest.mark.parametrize("probed", [10, 70, 330, 1000])
def test_top_joined_rows_are_exact_regardless_of_probe_size(spark, monkeypatch, probed):
    monkeypatch.setattr(numbering, "PROBED_ROWS", probed)
    join_keys_df = make_df("id bigint", [(key,) for key in range(0, 400, 9)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        source_df = make_df(SCHEMA, ROWS)
        top_df = numbering.top_joined_rows(
            source_df,
            ["score"],
            lambda df: df.join(join_keys_df, "id"),
            [F.desc("id")],
            20,
        )
    expected = sorted(ROWS[::9], key=lambda row: (row[2] or 0, -row[0]))[:20]
    assert collect_tuples(top_df, "id", "team", "score") == expected


@pytest.mark.parametrize("stored, first", [([], 1), ([(3,), (41,)], 42)])
def test_new_ids_start_after_max_stored_id(stored, first):
    batch_df = make_df("seq int", [(9,), (2,)])
    assert collect_tuples(
        numbering.assign_ids(batch_df, ["seq"], make_df("id bigint", stored))
    ) == [(2, first), (9, first + 1)]


def test_explode_sequence_continues_across_blocks(monkeypatch):
    monkeypatch.setattr(grids, "SERIES_BLOCK", 4)
    exploded_df = grids.explode_sequence(
        make_df("last bigint", [(1,), (4,), (9,)]), F.col("last"), "number"
    )
    assert_same_rows(
        exploded_df,
        [(last, number) for last in (1, 4, 9) for number in range(1, last + 1)],
    )


def test_multiplication_grid_is_in_numeric_order(spark):
    lines = [
        line
        for (line,) in collect_tuples(grids.multiplication_grid(spark, 10, 11), "line")
    ]
    assert lines == [f"{i}x{j}={i * j}" for i in range(1, 11) for j in range(1, 12)]


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize(
    ("aggregate", "combine"), [(F.sum, operator.add), (F.max, max)], ids=["sum", "max"]
)
def test_running_aggregates_continue_across_partitions(aggregate, combine):
    values = [key * 37 % 101 + key // 3 for key in range(300)]
    df = make_df("key int, value int", enumerate(values)).repartition(3)
    result_df = numbering.running_aggregate(
        df, ["key"], aggregate, F.col("value"), "so_far"
    )
    assert_same_rows(result_df, zip(range(300), values, accumulate(values, combine)))
