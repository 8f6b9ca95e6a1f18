"""Test that the packed shuffle returns global aggregates for each block's keys, directly or through relays."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelcare.llm import arrays
from reelcare.llm.tally import (
    REQUEST_SCHEMA,
    ShardedAggregator,
    grand_totals,
    read_responses,
)
from tests.support import make_df


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_pack_unpack_round_trip(columns):
    packed = arrays.pack(*(np.array(column, dtype=np.int64) for column in columns))
    assert [column.tolist() for column in arrays.unpack(packed)] == columns


@settings(deadline=None)
@given(st.lists(st.text("a\0", min_size=1, max_size=26).map(str.encode), min_size=1))
def test_span_hashes_match_iff_spans_are_equal(spans):
    offsets = arrays.lengths_to_offsets([len(span) for span in spans])
    keys = arrays.hash_spans(
        np.frombuffer(b"".join(spans), dtype=np.uint8), offsets[:-1], offsets[1:]
    ).tolist()
    assert len(set(keys)) == len(set(spans)) == len(set(zip(keys, spans)))


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**63 - 1))))
def test_sort_is_stable_even_when_keys_differ_only_in_low_bits(keys):
    sorted_keys, order = arrays.sort_keys(np.array(keys, dtype=np.int64))
    assert list(zip(sorted_keys, order)) == sorted(zip(keys, range(len(keys))))


@pytest.mark.parametrize(
    "tally",
    [ShardedAggregator(0, 12), ShardedAggregator(4, 12), ShardedAggregator(5, 2)],
    ids=["one shard", "direct", "two relays"],
)
def test_returns_global_aggregates_and_one_owner_per_key(tally):
    rng = np.random.default_rng(1)
    keys_by_block = {
        block: np.unique(
            arrays.to_keys(np.append(rng.integers(400, size=15 * block), 0))
        )
        for block in range(12)
    }
    values_by_block = {
        block: rng.integers(1, 1000, size=len(keys))
        for block, keys in keys_by_block.items()
    }
    expected_sums, expected_mins = Counter(), {}
    for block, keys in keys_by_block.items():
        for key, value in zip(keys, values_by_block[block]):
            expected_sums[key] += value
            expected_mins[key] = min(expected_mins.get(key, value), value)
    requests = [
        row
        for block, keys in keys_by_block.items()
        for row in zip(*tally.ask(block, keys, *[values_by_block[block]] * 2).values())
    ]

    responses_df = tally.answer(
        make_df(REQUEST_SCHEMA, requests),
        (np.add, np.minimum),
        lambda _, aggregates: (aggregates, np.sum(aggregates, axis=1)),
    )
    rows = responses_df.toArrow().to_pylist()
    owner_counts = Counter()
    for block, keys in keys_by_block.items():
        sums, mins, is_owner = read_responses(
            [row for row in rows if row["block"] == block], 2
        )
        assert sums.tolist() == [
            expected_sums[key] for key in keys
        ] and mins.tolist() == [expected_mins[key] for key in keys]
        owner_counts.update(keys[is_owner])
    assert owner_counts == Counter(set(expected_sums))
    assert grand_totals(responses_df, 2) == [
        expected_sums.total(),
        sum(expected_mins.values()),
    ]
