"""Check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelcare.llm import jaccard
from reelcare.llm.skip_join import SkipIndex, find_similar_sets
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.llm.plain import groups, links, get_shingles
from tests.support import assert_same_rows, counting_rows, collect_tuples


def make_corpus():
    """Build rows with near-threshold clusters, a transitive chain, boilerplate, duplicates, short texts and edge cases."""
    texts = [
        apply_random_edits(
            generate_text(120, cluster), variant % 5, 100 * cluster + variant
        )
        for cluster in range(3)
        for variant in range(25)
    ]
    texts += [
        " ".join(words(400, 7)[start : start + 100]) for start in range(0, 200, 8)
    ]
    texts += [
        f"{generate_text(80, 8)} {generate_text(4 + i, 1000 + i)}" for i in range(20)
    ]
    texts += [generate_text(50, 9)] * 15 + [
        generate_text(50, 9).upper().replace(" ", "\n\t"),
        "one two",
        "ONE  two",
        "one two three",
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, generate_text(50, 9))]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=1, max_size=15),
    st.integers(1, 100),
    st.booleans(),
)
def test_skip_join_matches_brute_force(sets, threshold_percent, use_complement):
    sets = [set(range(30)) - tokens for tokens in sets] if use_complement else sets
    shared_tokens = [
        np.array(
            [t for t in tokens if sum(t in other for other in sets) > 1], dtype=np.int64
        )
        for tokens in sets
    ]
    neighbors_by_set = dict(
        find_similar_sets(
            shared_tokens, np.array([len(tokens) for tokens in sets]), threshold_percent
        )
    )
    pairs = {
        (set_id, neighbor)
        for set_id, neighbors in neighbors_by_set.items()
        for neighbor in neighbors
    }
    assert len(neighbors_by_set) == len(sets) and pairs == {
        pair[::step] for pair in links(sets, threshold_percent) for step in (1, -1)
    }


def test_near_duplicates_reuse_a_single_index_probe():
    sets = [np.delete(np.arange(200), [i, i + 50]) for i in range(40)]
    with patch.object(
        SkipIndex, "candidates", autospec=True, side_effect=SkipIndex.candidates
    ) as candidates_spy:
        results = list(find_similar_sets(sets, np.full(40, 198), 80))
    assert candidates_spy.call_count == 1 and all(
        len(neighbors) == 39 for _, neighbors in results
    )


def test_groups_match_brute_force():
    assert_same_rows(
        jaccard.find_near_duplicate_groups(documents(make_corpus())),
        groups(make_corpus()),
    )


@pytest.mark.usefixtures("many_blocks", "relayed_tallies")
def test_clusters_larger_than_a_tile_stay_connected(monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 3 * jaccard.MIN_SET_WEIGHT)
    assert_same_rows(
        jaccard.find_near_duplicate_groups(documents(make_corpus())),
        groups(make_corpus()),
    )


@pytest.mark.parametrize(
    "tile_shingles", [jaccard.TILE_SHINGLES, 64 * jaccard.MIN_SET_WEIGHT]
)
def test_shuffled_rows_scale_linearly_with_cluster_size(
    spark, monkeypatch, tile_shingles
):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile_shingles)

    def count_shuffled_rows(num_docs):
        suffixes = (
            (doc_id, generate_text(1 if doc_id % 2 else 20, 10_000 + doc_id, 10**9))
            for doc_id in range(num_docs)
        )
        rows = [
            (doc_id, " ".join([*words(104 - len(suffix.split()), 1), suffix]))
            for doc_id, suffix in suffixes
        ]
        with counting_rows(spark) as row_counts:
            assert (
                jaccard.find_near_duplicate_groups(documents(rows))
                .filter("component_id = 1")
                .count()
                == num_docs // 2
            )
        return row_counts["shuffled"]

    assert count_shuffled_rows(4_000) < 2.2 * count_shuffled_rows(2_000)


def test_templated_texts_just_below_threshold_have_bounded_replication():
    def fill_template(seed):
        rng, tokens = random.Random(seed), words(200, 1)
        for position in range(5, 200, 10):
            tokens[position] = f"choice{rng.randrange(2)}"
        return " ".join(tokens)

    rows = [(doc_id, fill_template(doc_id)) for doc_id in range(600)]
    with patch.object(
        jaccard, "_join_tiles", wraps=jaccard._join_tiles
    ) as join_tiles_spy:
        assert_same_rows(
            jaccard.find_near_duplicate_groups(documents(rows)), groups(rows)
        )
    (assignments_df,) = (call.args[0] for call in join_tiles_spy.call_args_list)
    assert (
        assignments_df.count()
        == assignments_df.select("host", "set_id").distinct().count()
        < 8 * len(rows)
    )


def test_finds_all_similar_pairs_of_distinct_sets(monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 8 * jaccard.MIN_SET_WEIGHT)
    texts = [text for _, text in make_corpus()]
    pairs_df, members_df = jaccard.find_similar_pairs(documents(enumerate(texts)))
    set_id_by_doc = dict(collect_tuples(members_df))
    expected = {
        tuple(sorted((set_id_by_doc[i], set_id_by_doc[j])))
        for i, j in links([get_shingles(text) for text in texts])
    }
    assert_same_rows(pairs_df, {(a, b) for a, b in expected if a != b})


def test_similarity_threshold_is_inclusive():
    base = words(14, 1)
    rows = [(1, " ".join(base)), (2, " ".join(base[:12])), (3, " ".join(base[3:]))]
    assert_same_rows(
        jaccard.find_near_duplicate_groups(documents(rows)),
        [(1, 10, 1), (2, 8, 1), (3, 7, 3)],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    text = generate_text(200, 1)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 1)),
        (None, text),
        (8, None),
        (9, ""),
        (10, ""),
        (None, "alone"),
    ]
    docs_df = documents(rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [(5, text), *rows[4:]])


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_blank_texts(rows):
    assert_same_rows(jaccard.find_near_duplicate_groups(documents(rows)), groups(rows))
