"""Check that every prefix of a mixed stream stays within one block of the target source weights."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelcare.llm import mixing
from reelcare.llm.mixing import mix_sources
from reelcare.llm.pfair import Schedule
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_tuples

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def make_corpus(**sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (doc_id, None if source == "null" else source, "text")
        for doc_id, source in enumerate(sources)
    ]


def compute_max_lag(order, weights):
    slot_counts, max_lag = Counter(), 0
    for elapsed, source in enumerate(order, 1):
        slot_counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(slot_counts[key] - Fraction(elapsed * w, sum(weights.values())))
                for key, w in weights.items()
            ),
        )
    return max_lag


def reference_schedule(weights, num_slots):
    """Yield the source for each slot, scheduling released blocks by earliest deadline first."""
    total_weight = sum(weights)
    slot_counts = [0] * len(weights)
    release = np.zeros(len(weights))
    deadline = np.array([-(-total_weight // weight) for weight in weights])
    for slot in range(num_slots):
        source = np.argmin(np.where(release <= slot, deadline, np.inf))
        slot_counts[source] += 1
        release[source] = slot_counts[source] * total_weight // weights[source]
        deadline[source] = -(
            -(slot_counts[source] + 1) * total_weight // weights[source]
        )
        yield source


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 3)), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_slot_ranges_match_sequential_reference_schedule(lanes, range_size):
    schedule = Schedule(
        [Fraction(weight, 7) for weight, _ in lanes],
        [num_members for _, num_members in lanes],
    )
    weights = {
        (lane, member): weight
        for lane, (weight, num_members) in enumerate(lanes)
        for member in range(num_members)
    }
    order = [
        row[1:3]
        for start in range(0, 20 * range_size, range_size)
        for row in schedule.slots(start, start + range_size)
    ]
    assert order == [
        list(weights)[source]
        for source in reference_schedule(list(weights.values()), 20 * range_size)
    ]
    assert compute_max_lag(order, weights) < 1


def test_preserves_exact_weights_for_many_skewed_sources(monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_SLOTS", 1_000)
    sizes = {"web": 6_000, **{f"site{i}": 1 + i % 7 for i in range(3_000)}}
    mixed_df = mix_sources(
        documents(make_corpus(**sizes), SOURCE_DOCS_SCHEMA), block_size=2
    ).filter("position % 2 = 0")
    order = [
        source
        for _, source in sorted(collect_tuples(mixed_df.select("slot", "source")))
    ]
    sources = sorted(dict.fromkeys(order), key=sizes.get)
    weights = [Fraction(sizes[source] ** 0.7) for source in sources]
    assert len(sources) == 3_001 and order == [
        sources[i] for i in reference_schedule(weights, len(order))
    ]
    total_weight = float(sum(weights))
    slot_counts = Counter()
    for slot, source in enumerate(order):
        share = sizes[source] ** 0.7 / total_weight
        assert (
            slot * share - slot_counts[source] < 1
            and slot_counts[source] < (slot + 1) * share
        )
        slot_counts[source] += 1


@pytest.mark.usefixtures("everything_is_large")
def test_mix_matches_weights_and_includes_all_documents_of_weighted_sources():
    rows = make_corpus(web=400, books=90, null=70, unwanted=5, unlisted=5)
    weights = {"web": 5, "books": 3, None: 2, "unwanted": 0}
    mixed_table = (
        mix_sources(
            documents(rows, SOURCE_DOCS_SCHEMA, "position"), weights, block_size=4
        )
        .orderBy("position")
        .toArrow()
    )
    assert mixed_table["position"].to_pylist() == list(range(len(mixed_table))) and set(
        mixed_table["lane"].to_pylist()
    ) == {"extra"}
    blocks = sorted(
        set(collect_tuples(mixed_table, "slot", "source", "release", "deadline"))
    )
    assert len(blocks) == len(mixed_table) // 4 and all(
        release <= slot < deadline for slot, _, release, deadline in blocks
    )
    assert compute_max_lag([source for _, source, _, _ in blocks], weights) < 1
    samples = collect_tuples(mixed_table, "source", "epoch", "doc_id")
    assert len(set(samples)) == len(samples) and {
        doc_id for _, epoch, doc_id in samples if epoch == 0
    } == set(range(560))
    assert (
        epochs := [epoch for source, epoch, _ in samples if source == "books"]
    ) == sorted(epochs) and epochs[-1] == 2


def test_default_weights_upsample_small_sources_regardless_of_partitioning():
    docs_df = documents(make_corpus(web=900, books=100), SOURCE_DOCS_SCHEMA)
    mixed_df = mix_sources(docs_df, smoothing=0.5, block_size=1).select(
        "doc_id", "source", "weight", "position"
    )
    assert Counter(collect_tuples(mixed_df, "source", "weight")) == {
        ("web", 0.75): 900,
        ("books", 0.25): 300,
    }
    assert_same_rows(
        mix_sources(docs_df.repartition(7), smoothing=0.5, block_size=1).select(
            mixed_df.columns
        ),
        mixed_df,
    )


def test_max_epochs_limits_source_repetition():
    mixed_df = mix_sources(
        documents(make_corpus(web=100, rare=3), SOURCE_DOCS_SCHEMA),
        {"web": 1, "rare": 1},
        max_epochs=2,
    )
    assert Counter(source for (source,) in collect_tuples(mixed_df, "source")) == {
        "web": 13 * 8,
        "rare": 2 * 3,
    }


@pytest.mark.parametrize(
    ("limit", "weights"),
    [({}, (1, 1)), ({"max_epochs": 4}, (5, 1))],
    ids=["free", "limited"],
)
def test_small_source_matches_reported_weight_throughout_mix(limit, weights):
    docs_df = documents(make_corpus(web=200, rare=10), SOURCE_DOCS_SCHEMA)
    weight_by_source = dict(zip(("web", "rare"), weights))
    mixed_table = (
        mix_sources(docs_df, {"web": 1, "rare": 1}, block_size=2, **limit)
        .orderBy("position")
        .toArrow()
    )
    assert mixed_table["position"].to_pylist() == list(range(len(mixed_table)))
    assert set(mixed_table["doc_id"].to_pylist()) == set(range(210))
    assert set(collect_tuples(mixed_table, "source", "weight")) == {
        (source, weight / sum(weights)) for source, weight in weight_by_source.items()
    }
    assert compute_max_lag(mixed_table["source"].to_pylist()[::2], weight_by_source) < 1
    assert max(mixed_table["epoch"].to_pylist()) + 1 == limit.get("max_epochs", 20)


def test_equal_weight_sources_each_have_bounded_lag():
    rows = make_corpus(web=60, **{f"site{i}": 1 for i in range(40)})
    mixed_rows = collect_tuples(
        mix_sources(documents(rows, SOURCE_DOCS_SCHEMA), smoothing=1, block_size=1),
        "position",
        "source",
        "weight",
    )
    assert len(mixed_rows) == 100 and {
        weight for _, source, weight in mixed_rows if source != "web"
    } == {0.01}
    assert (
        compute_max_lag(
            [source for _, source, _ in sorted(mixed_rows)],
            Counter(source for _, source, _ in rows),
        )
        < 1
    )


@pytest.mark.parametrize(("max_epochs", "uses"), [(None, 30), (4, 20)])
def test_low_weight_sources_keep_individual_weights(max_epochs, uses):
    docs_df = documents(make_corpus(web=360, wiki=5, null=10), SOURCE_DOCS_SCHEMA)
    mixed_df = mix_sources(
        docs_df, {"web": 36, "wiki": 3, None: 1}, block_size=1, max_epochs=max_epochs
    )
    mixed_table = mixed_df.orderBy("position").toArrow()
    assert mixed_table["position"].to_pylist() == list(range(len(mixed_table)))
    assert set(mixed_table["doc_id"].to_pylist()) == set(range(375))
    low_weight_order = [
        source for source in mixed_table["source"].to_pylist() if source != "web"
    ]
    assert (
        Counter(low_weight_order) == {"wiki": uses, None: 10}
        and compute_max_lag(low_weight_order, Counter(low_weight_order)) < 1
    )


def test_very_small_weight_is_not_rounded_up():
    mixed_df = mix_sources(
        documents(make_corpus(web=199, rare=1), SOURCE_DOCS_SCHEMA),
        smoothing=1,
        block_size=1,
    )
    assert_same_rows(
        mixed_df.select("source", "weight"), [("web", 0.995)] * 199 + [("rare", 0.005)]
    )


def test_edge_case_rows_get_unique_positions():
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "a", ""),
        (None, None, "x" * 100_000),
        (2, "", "text"),
    ]
    mixed_table = mix_sources(
        documents(rows, SOURCE_DOCS_SCHEMA), max_epochs=1
    ).toArrow()
    assert_same_rows(mixed_table.select(["doc_id", "source", "text"]), rows)
    assert len(set(mixed_table["position"].to_pylist())) == len(rows)


def test_positions_are_deterministic_for_duplicate_or_null_ids():
    rows = [(i % 2 or None, "web", f"text {i}") for i in range(40)]
    forward_df, reversed_df = (
        mix_sources(documents(input_rows, SOURCE_DOCS_SCHEMA))
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_handles_empty_input():
    assert mix_sources(documents([], SOURCE_DOCS_SCHEMA)).isEmpty()
