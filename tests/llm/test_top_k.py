"""Test dual-tree top-k search against brute-force pairwise scoring."""

from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcare.llm import cover_tree, top_k
from reelcare.llm.cover_tree import CoverTree, DualTreeSearch
from tests.llm.corpus import documents
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        others = (
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        )
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def generate_clustered_vectors(count, dimension, scale):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(20, dimension))
    points = centres[rng.integers(20, size=count)] + 0.05 * rng.normal(
        size=(count, dimension)
    )
    return (scale * points).astype(np.int64)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(2_000, 6, 1000))
    assert sorted(tree.points(np.flatnonzero(tree.child_count == 0))) == list(
        range(2_000)
    )
    for node in np.flatnonzero(tree.child_count):
        children = tree.children([node])
        assert (tree.centre[children[0]] == tree.centre[node]).all() and tree.radius[
            children
        ].max() < tree.radius[node]
        assert (
            np.linalg.norm(
                tree.vectors[tree.points([node])] - tree.centre[node], axis=1
            ).max()
            == tree.radius[node]
        )
        separation = min(
            np.linalg.norm(a - b) for a, b in combinations(tree.centre[children], 2)
        )
        assert separation > tree.radius[children].max()


@pytest.mark.parametrize(
    "scale", [3, 1000, 10**8], ids=["many ties", "ordinary", "beyond doubles"]
)
def test_search_is_exact_and_prunes_most_pairs(scale):
    vectors = generate_clustered_vectors(3_000, 6, scale)
    ids = np.random.default_rng(0).permutation(3_000)
    search = DualTreeSearch(ids[:600], vectors[:600], ids, vectors, 10)
    scores, neighbour_ids = search.run()
    exact_scores = vectors[:600] @ vectors.T
    np.fill_diagonal(exact_scores, cover_tree.NO_SCORE)
    top_indices = np.lexsort((np.tile(ids, (600, 1)), -exact_scores))[:, :10]
    assert (neighbour_ids == ids[top_indices]).all() and (
        scores == np.take_along_axis(exact_scores, top_indices, 1)
    ).all()
    assert search.evaluated < 0.5 * exact_scores.size


@pytest.mark.usefixtures("everything_is_large")
def test_blockwise_search_returns_global_top_k(monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 40 * top_k.MIN_DIMENSION)
    monkeypatch.setattr(cover_tree, "LEAF_POINTS", 4)
    rows = list(
        enumerate(
            generate_clustered_vectors(200, 5, 50).tolist() + [[40, -3, 7, 0, 12]] * 100
        )
    )
    result_df = top_k.top_inner_products(
        documents(rows[::3], VECTORS_SCHEMA),
        documents(rows, VECTORS_SCHEMA, "column"),
        5,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::3], rows, 5))


def test_prunes_most_cell_pairs_before_shuffle_for_clustered_vectors(monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 100 * top_k.MIN_DIMENSION)
    rows = list(enumerate(generate_clustered_vectors(1_000, 12, 1000).tolist()))
    with patch.object(top_k, "_search", wraps=top_k._search) as search_spy:
        result_df = top_k.top_inner_products(
            make_df(VECTORS_SCHEMA, rows[::5]), make_df(VECTORS_SCHEMA, rows), 5
        )
    assert_same_rows(result_df, brute_force_top_k(rows[::5], rows, 5))
    _, _, pair_mask, _ = search_spy.call_args.args
    assert pair_mask[pair_mask.any(axis=1)].mean() < 0.2


def test_finds_large_norm_vectors_and_raises_only_if_returned_score_overflows():
    rows = [
        (1, [1024, 0]),
        (2, [1024 * 3_000_000, 0]),
        (3, [2**52 + 1, -(2**62)]),
        (4, [-(2**62), 0]),
        (5, [1, 1]),
    ]
    query_df = make_df(VECTORS_SCHEMA, rows[:1])
    candidates_df = make_df(VECTORS_SCHEMA, rows)
    assert_same_rows(
        top_k.top_inner_products(query_df, candidates_df, 3),
        brute_force_top_k(rows[:1], rows, 3),
    )
    with pytest.raises(Exception, match="vectors 1 and 4 overflows"):
        top_k.top_inner_products(query_df, candidates_df, 4).collect()


def test_handles_ragged_vectors_nulls_and_duplicate_ids():
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 9]), (5, [0, 1])]
    invalid_rows = [(5, [0, 1]), (5, [7, 7]), (6, None), (7, [1, None]), (None, [9, 9])]
    vectors_df = make_df(VECTORS_SCHEMA, valid_rows + invalid_rows)
    assert_same_rows(
        top_k.top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_input():
    embeddings = [
        [0.5, -0.0001],
        [float("nan")],
        [1.0, float("-inf")],
        [None, 1.0],
        None,
        [],
    ]
    quantised_df = make_df("embedding array<float>", zip(embeddings)).select(
        top_k.quantise(F.col("embedding"))
    )
    assert_same_rows(
        quantised_df, [([512, -1],), (None,), (None,), (None,), (None,), ([],)]
    )


def test_returns_no_rows_for_empty_input_or_self_match():
    single_row_df = make_df(VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(VECTORS_SCHEMA, [])
    assert all(
        top_k.top_inner_products(*inputs).isEmpty()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )
