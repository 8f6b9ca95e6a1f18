"""Test that sharding matches an in-memory search over all groups and minimises the maximum shard size."""

from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, groupby, pairwise
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelcare.llm import sharding
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def brute_force_minimax_shard_size(sizes, num_shards):
    """Return the smallest achievable maximum shard size by recursively trying every cut point."""
    offsets = [0, *accumulate(sizes)]

    @cache
    def minimax_size(start, remaining_shards):
        if remaining_shards == 1:
            return offsets[-1] - offsets[start]
        return min(
            max(offsets[cut] - offsets[start], minimax_size(cut, remaining_shards - 1))
            for cut in range(start, len(offsets))
        )

    return minimax_size(0, num_shards)


def reference_cuts(sizes, num_shards):
    offsets = [0, *accumulate(sizes)]

    def greedy_cuts(capacity):
        cut_indices = [0]
        for _ in range(num_shards):
            max_index = bisect_right(offsets, offsets[cut_indices[-1]] + capacity) - 1
            cut_indices.append(min(max(max_index, cut_indices[-1] + 1), len(sizes)))
        return [offsets[index] for index in cut_indices]

    capacity = bisect_right(
        range(offsets[-1]),
        False,
        1,
        key=lambda capacity: greedy_cuts(capacity)[-1] == offsets[-1],
    )
    cuts = greedy_cuts(capacity)
    min_size = max(capacity - max(sizes), 1)
    for shard in reversed(range(num_shards)):
        cuts[shard] = min(
            cuts[shard],
            offsets[max(bisect_right(offsets, cuts[shard + 1] - min_size) - 1, 0)],
        )
    return cuts[:-1]


def run_minimax_cuts(sizes, num_shards):
    return sharding.minimax_cuts(
        make_df("start bigint, end bigint", pairwise([0, *accumulate(sizes)])),
        num_shards,
    )


def check_and_get_shard_sizes(sharded_df):
    """Assert that slots are contiguous and duplicate texts are adjacent, then return the group sizes per shard."""
    rows = sorted(
        collect_tuples(sharded_df, "shard", "slot", "text", "size"),
        key=lambda row: row[:2],
    )
    group_sizes = defaultdict(list)
    for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
        shard_rows = list(shard_rows)
        assert [slot for _, slot, _, _ in shard_rows] == list(range(len(shard_rows)))
        group_sizes[shard] = [
            sum(row[3] for row in group)
            for _, group in groupby(shard_rows, key=lambda row: row[2] or "")
        ]
    assert sum(map(len, group_sizes.values())) == len(
        {text or "" for _, _, text, _ in rows}
    )
    return group_sizes


@pytest.mark.parametrize("seed", range(8))
def test_cuts_minimise_max_shard_size(seed):
    rng = Random(seed)
    sizes = [
        rng.choice([1, 2, 7, rng.randrange(1, 60), 20 + seed**3])
        for _ in range(rng.randrange(1, 50))
    ]
    num_shards = rng.choice([1, 2, 5, 9, 30])
    shard_sizes = [
        end - start
        for start, end in pairwise([*run_minimax_cuts(sizes, num_shards), sum(sizes)])
    ]
    assert max(shard_sizes) == brute_force_minimax_shard_size(sizes, num_shards)
    assert max(shard_sizes) - min(shard_sizes) <= max(sizes)
    assert sum(shard_size > 0 for shard_size in shard_sizes) == min(
        num_shards, len(sizes)
    )


@pytest.mark.parametrize(
    "size",
    [
        lambda rng: 100,
        lambda rng: rng.randrange(16, 5_000),
        lambda rng: int(16 * rng.paretovariate(1.1)),
        lambda rng: 2**36 if rng.random() < 0.0001 else rng.randrange(2**20),
    ],
    ids=["equal", "even", "heavy tail", "huge groups"],
)
def test_search_near_cuts_matches_full_search(size):
    rng = Random(1)
    sizes = [size(rng) + 1 for _ in range(60_001)]
    row_counts = []
    original_search = sharding._search

    def search_spy(groups_df, *args):
        row_counts.append(groups_df.count())
        return original_search(groups_df, *args)

    with patch.object(sharding, "_search", search_spy):
        assert run_minimax_cuts(sizes, 12) == reference_cuts(sizes, 12)
    assert len(row_counts) <= 5 and max(row_counts) < len(sizes) / 10


def test_cuts_are_exact_with_narrow_search_window(monkeypatch):
    monkeypatch.setattr(sharding, "REACH", 1)
    sizes = [int(16 * Random(seed).paretovariate(1.5)) for seed in range(500)]
    assert run_minimax_cuts(sizes, 7) == reference_cuts(sizes, 7)


def test_handles_edge_case_rows_and_column_name_collisions():
    rows = [
        (doc_id, generate_text(5 + doc_id % 90, doc_id % 70)) for doc_id in range(200)
    ] + make_edge_case_rows()
    sharded_df = sharding.shard_documents(
        documents(rows, DOCS_SCHEMA, "group", "part", "slot"), 6
    )
    expected = [
        (doc_id, text, len((text or "").encode()) + 16, "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(sharded_df.select("doc_id", "text", "size", "group"), expected)
    assert set(INTERNAL_COLUMN_NAMES) < set(sharded_df.columns)
    group_sizes = check_and_get_shard_sizes(sharded_df)
    assert list(group_sizes) == list(range(6))
    assert max(map(sum, group_sizes.values())) == brute_force_minimax_shard_size(
        sum(group_sizes.values(), []), 6
    )


def test_hot_key_gets_one_shard_with_slots_assigned_in_parallel(
    spark, everything_is_large
):
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'the same', 'text ' || id) AS text"
    )
    sharded_df = sharding.shard_documents(docs_df, 10)
    hot_shard_size, *other_sizes = map(
        sum, check_and_get_shard_sizes(sharded_df).values()
    )
    assert (
        hot_shard_size == 2_000 * 24
        and len(other_sizes) == 9
        and max(other_sizes) < 1.02 * min(other_sizes)
    )
    row_counts = Counter(
        collect_tuples(sharded_df.select("shard", F.spark_partition_id()))
    )
    assert max(count for (shard, _), count in row_counts.items() if shard == 0) < 600


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def get_assignments(rows, session=spark, seed=0):
        return set(
            collect_tuples(
                sharding.shard_documents(
                    session.createDataFrame(rows, DOCS_SCHEMA), 4, seed=seed
                )
            )
        )

    rows = [(doc_id, generate_text(9, doc_id % 30)) for doc_id in range(90)]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert (
        get_assignments(rows)
        == get_assignments(rows[::-1], other_session)
        != get_assignments(rows, seed=1)
    )


def test_supports_custom_grouping_column():
    schema = f"{DOCS_SCHEMA}, site int"
    rows = [(i // 40, generate_text(5 + i % 30, i), i % 17 or None) for i in range(150)]
    sharded_df, reversed_df = (
        sharding.shard_documents(make_df(schema, rows[::step]), 4, together="site")
        for step in (1, -1)
    )
    assignments = sorted(collect_tuples(sharded_df, "shard", "slot", "site", "size"))
    shard_sizes = Counter()
    groups = [
        (shard, sum(row[3] for row in group))
        for (shard, _), group in groupby(assignments, key=lambda row: row[::2])
    ]
    for shard, size in groups:
        shard_sizes[shard] += size
    assert len(assignments) == 150 and len(groups) == 17
    assert max(shard_sizes.values()) == brute_force_minimax_shard_size(
        [size for _, size in groups], 4
    )
    assert_same_rows(reversed_df, sharded_df)


def test_handles_empty_input_and_rejects_zero_shards():
    assert sharding.shard_documents(documents([]), 3).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        sharding.shard_documents(documents([]), 0)


def test_physical_plan_has_no_python_udfs():
    plan = (
        sharding.shard_documents(documents([(1, "a")]), 2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "InArrow" not in plan


def test_writes_shard_documents_in_slot_order(output):
    rows = [(doc_id, generate_text(20, doc_id % 80)) for doc_id in range(120)]
    sharded_df = sharding.shard_documents(make_df(DOCS_SCHEMA, rows), 3)
    manifest = collect_tuples(sharding.write_shards(sharded_df, output))
    actual = []
    for shard, count, size in manifest:
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(count)) and sum(
            row["size"] for row in shard_rows
        ) == size
        actual += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert len(manifest) == 3 and sorted(actual) == rows
