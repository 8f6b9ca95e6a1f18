"""Check the table-count sampler against the Chinese restaurant process (CRP), and the model on counts and held-out text."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcare.llm.pitman_yor import score_documents
from reelcare.llm.seating import sample_table_counts
from reelcare.llm.stirling import MAX_TABULATED_CUSTOMERS, log_stirling
from tests.llm.corpus import DOCS_SCHEMA, documents, make_edge_case_rows, generate_text
from tests.llm.plain import compute_unigram_scores
from tests.llm.plain_restaurants import compute_pitman_yor_scores
from tests.support import assert_same_rows, collect_tuples

WORDS = [f"w{i}" for i in range(30)]
FAST_SAMPLER_PARAMS = {"burn_in": 1, "samples": 2}


def table_distribution(customers, weight, discount):
    """Compute the exact table-count distribution by marginalizing over each customer's table assignment in turn."""
    probs = np.array([0.0, 1.0])
    for num_seated in range(1, customers):
        probs = np.append(
            probs * (num_seated - discount * np.arange(len(probs))), 0
        ) + np.append(0, probs * weight)
        probs /= probs.sum()
    return probs


def generate_markov_text(seed, length=40):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state, tokens = random.Random(seed), seed, []
    for _ in range(length):
        state = (7 * state + rng.choice([1, 1, 1, 2])) % len(WORDS)
        tokens.append(WORDS[state])
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("customers", "weight"), [(2, 0.3), (7, 2.0), (100, 0.01), (128, 40.0)]
)
def test_table_counts_match_crp_distribution(customers, weight):
    samples = sample_table_counts(
        np.full(40_000, customers), np.full(40_000, weight), 0.75, np.arange(40_000), 1
    )
    observed = np.bincount(samples, minlength=customers + 1) / len(samples)
    assert observed == pytest.approx(
        table_distribution(customers, weight, 0.75), abs=0.01
    )


@pytest.mark.parametrize(
    ("customers", "weight"), [(129, 0.01), (200, 8.0), (300, 5_000.0), (2_000, 90.0)]
)
def test_table_counts_match_crp_mean_and_std_for_large_customer_counts(
    customers, weight
):
    samples = sample_table_counts(
        np.full(40_000, customers), np.full(40_000, weight), 0.75, np.arange(40_000), 1
    )
    pmf = table_distribution(customers, weight, 0.75)
    table_counts = np.arange(customers + 1)
    assert samples.mean() == pytest.approx(pmf @ table_counts, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(pmf @ table_counts**2 - (pmf @ table_counts) ** 2), rel=0.1
    )


@pytest.mark.parametrize("customers", [65, 129, 1_024, 3_000])
@pytest.mark.parametrize("weight", [1e-12, 0.4, 3.0, 400.0, 3e5, 1e12])
def test_table_counts_match_crp_cdf_for_large_customer_counts(customers, weight):
    samples = sample_table_counts(
        np.full(20_000, customers), np.full(20_000, weight), 0.75, np.arange(20_000), 1
    )
    observed = np.bincount(samples, minlength=customers + 1) / len(samples)
    assert (
        np.abs(np.cumsum(observed - table_distribution(customers, weight, 0.75))).max()
        < 0.014
    )


def test_additional_table_count_is_asymptotically_poisson():
    samples = sample_table_counts(
        np.full(20_000, 10**12), np.full(20_000, 1.5), 0.75, np.arange(20_000), 1
    )
    poisson_pmf = [math.exp(-2) * 2**k / math.factorial(k) for k in range(8)]
    assert np.bincount(samples)[1:9] / len(samples) == pytest.approx(
        poisson_pmf, abs=0.01
    )


def test_samples_are_independent_of_batch_composition():
    rng = np.random.default_rng(1)
    keys = np.arange(3_000)
    customers = (10 ** rng.uniform(0, 10, 3_000)).astype(np.int64)
    weights = 10 ** rng.uniform(-9, 11, 3_000)
    table_counts = sample_table_counts(customers, weights, 0.75, keys, 1)
    assert ((1 <= table_counts) & (table_counts <= customers)).all()
    assert (
        sample_table_counts(customers[::-7], weights[::-7], 0.75, keys[::-7], 1)
        == table_counts[::-7]
    ).all()


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.75, 0.98])
def test_log_stirling_integral_matches_recurrence_and_is_concave(discount):
    customers = 2 * MAX_TABULATED_CUSTOMERS
    row = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_terms = row + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        row = np.logaddexp(
            np.append(-np.inf, row), np.append(existing_table_terms, -np.inf)
        )
    actual = log_stirling(
        np.full(customers, customers), np.arange(1, customers + 1), discount
    )
    assert actual == pytest.approx(
        np.stack([row, np.append(row[1:], -np.inf)]), abs=1e-7
    )
    assert (np.diff(row, 2) < 0).all()


def test_scores_match_sequential_gibbs_sampler():
    rows = [
        (
            doc_id,
            f"{generate_markov_text(doc_id, 30)} {generate_text(10, doc_id, vocabulary=25)}",
        )
        for doc_id in range(120)
    ]
    rows += [(120 + i, "again " * 300) for i in range(5)]
    expected = compute_pitman_yor_scores(rows, lambda doc_id: doc_id % 10)
    scores = dict(
        collect_tuples(
            score_documents(documents(rows), F.col("doc_id") % 10 != 0),
            "doc_id",
            "score",
        )
    )
    assert scores == pytest.approx(expected, rel=0.03, abs=0.3)
    assert sum(scores.values()) == pytest.approx(sum(expected.values()), rel=0.01)


@pytest.mark.usefixtures("many_blocks")
def test_counts_and_base_scores_match_reference_and_held_out_perplexity_is_low():
    rows = [
        (doc_id, generate_markov_text(doc_id)) for doc_id in range(200)
    ] + make_edge_case_rows(9_005)
    expected = compute_unigram_scores(rows, lambda doc_id: doc_id and doc_id % 10)
    scores = score_documents(
        documents(rows, DOCS_SCHEMA, "held_out", "score"),
        F.col("doc_id") % 10 != 0,
        **FAST_SAMPLER_PARAMS,
    )
    scores = scores.withColumn("base_score", F.round("base_score", 5)).toArrow()
    assert_same_rows(scores.drop_columns(["score", "perplexity"]), expected)
    assert all(-math.inf < score < 0 for (score,) in collect_tuples(scores, "score"))
    # Excluding document boundaries, the Markov chain has a perplexity of 1.8, versus about 30 under a unigram model.
    assert (
        max(
            perplexity
            for doc_id, perplexity in collect_tuples(scores, "doc_id", "perplexity")
            if doc_id in range(0, 200, 10)
        )
        < 3
    )


@pytest.mark.usefixtures("many_blocks")
def test_probabilities_of_all_texts_sum_to_one():
    """With a one-word vocabulary, every token is that word or the unknown token, so the sum is a geometric series."""
    rng = random.Random(1)
    training_rows = [
        (doc_id, "a " * rng.choice([0, 1, 1, 2, 5]) + " " * 200)
        for doc_id in range(120)
    ]
    held_out_texts = ["", "a", "b", "a a", "a b", "b a", "b b"]
    rows = training_rows + [(-1 - i, text) for i, text in enumerate(held_out_texts)]
    scores = dict(
        collect_tuples(
            score_documents(
                documents(rows), F.col("doc_id") >= 0, **FAST_SAMPLER_PARAMS
            ),
            "doc_id",
            "score",
        )
    )
    probs = {text: 10 ** scores[-1 - i] for i, text in enumerate(held_out_texts)}
    transition_matrix = np.array(
        [
            [probs[f"{prev_word} {word}"] / probs[prev_word] for word in "ab"]
            for prev_word in "ab"
        ]
    )
    nonempty_probs = np.array([probs["a"], probs["b"]]) @ np.linalg.inv(
        np.eye(2) - transition_matrix
    )
    assert probs[""] + nonempty_probs.sum() == pytest.approx(1, abs=1e-9)


def test_sampled_strength_recovers_unigram_perplexity_when_context_is_uninformative():
    rows = [
        (doc_id, generate_text(100, doc_id, vocabulary=200)) for doc_id in range(300)
    ]
    held_out_df = score_documents(
        documents(rows), F.col("doc_id") >= 30, strength=1.0
    ).filter("held_out")
    (perplexity_ratio,) = held_out_df.selectExpr(
        "pow(10, sum(base_score - score) / sum(n_tokens))"
    ).first()
    assert 0.99 < perplexity_ratio < 1.02


def test_all_tokens_are_unknown_without_training_data():
    scores_df = score_documents(
        documents([(1, "a b"), (2, None)]), F.lit(None), burn_in=0, samples=1
    )
    assert_same_rows(
        scores_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_handles_empty_input():
    assert score_documents(documents([]), burn_in=0, samples=1).isEmpty()
