"""Check GRU gradients against finite differences, and test language identification on held-out texts."""

import random

import numpy as np
import pytest

from reelcare.llm import gru, language_id
from reelcare.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_predicted_language,
)
from tests.llm.corpus import DOCS_SCHEMA, documents, make_edge_case_rows
from tests.support import assert_same_rows, collect_tuples

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "bcd", "cda", "dab"],
    "down": ["cba", "dcb", "adc", "bad"],
    "other": ["жи", "ша", "ку"],
}


def generate_language_text(lang, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model():
    rows = [
        (doc_id, generate_language_text(lang, 30, doc_id), lang)
        for doc_id in range(40)
        for lang in SYLLABLES
    ]
    rows += [
        (None, None, "none"),
        (1, "123 !", "digits"),
        (2, generate_language_text("up", 30, 0), None),
    ]
    return fit_language_model(documents(rows, LABELLED_DOCS_SCHEMA), steps=80)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(np.float64) for param in gru.init_weights(3, 2, rng))
    )
    windows = rng.integers(2, size=(6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 1] = gru.PADDING
    _, gradient = gru.compute_loss_and_gradient(weights, windows, labels)
    for name, param in weights._asdict().items():
        step = 1e-6 * rng.normal(size=param.shape)
        perturbed_weights = (
            weights._replace(**{name: param + delta}) for delta in (step, -step)
        )
        loss_plus, loss_minus = (
            gru.compute_loss_and_gradient(w, windows, labels)[0]
            for w in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(getattr(gradient, name) * step), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = gru.init_weights(4, 2, np.random.default_rng(0))
    windows = np.array(
        [[1, 2, 3, gru.PADDING], [9, 2, 3, gru.PADDING], [1, 2, 9, gru.PADDING]]
    ).T
    probabilities = gru.predict_position_probabilities(weights, windows)
    assert len(set(probabilities[1, 0])) == 3
    assert probabilities[:3] == pytest.approx(
        gru.predict_position_probabilities(weights, windows[:3]), abs=1e-6
    )


def test_identifies_language_of_held_out_texts(model):
    assert model.languages == ("down", "other", "up")
    rows = [
        (num_words, generate_language_text(lang, num_words, 1000 + num_words), lang)
        for num_words in range(5, 60)
        for lang in SYLLABLES
    ]
    predictions = collect_tuples(
        identify_languages(documents(rows, LABELLED_DOCS_SCHEMA, "score"), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in predictions
    )


def test_long_text_is_scored_without_truncation(model):
    text = f"{generate_language_text('up', 5_000, 1)} {generate_language_text('down', 15_000, 2).upper()}"
    (prediction,) = collect_tuples(
        identify_languages(documents([(1, text)]), model),
        "lang_pred",
        "score",
        "coverage",
    )
    assert prediction == (
        "down",
        pytest.approx(0.75, abs=0.03),
        pytest.approx(0.75, abs=0.03),
    )


def softsign(values):
    return values / (1 + abs(values))


def reference_probabilities(weights, text):
    """Run the GRU byte by byte over the full text in each direction and average the per-position probabilities."""
    logits = np.tile(weights.bias.T, (len(text.encode()), 1)).astype(float)
    for direction, embedding, recurrent, output in zip((1, -1), *weights[:3]):
        state = np.zeros(output.shape[1])
        for position, byte in list(enumerate(text.encode().lower()))[::direction]:
            update, reset = (
                (1 + softsign(embedding[gate, byte] + state @ recurrent[gate])) / 2
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * softsign(
                embedding[2, byte] + reset * (state @ recurrent[2])
            )
            logits[position] += output @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("shut", [0, 1_000], ids=["as trained", "slow to forget"])
def test_scores_match_unwindowed_reference(model, monkeypatch, shut):
    monkeypatch.setattr(language_id, "STRETCH_WINDOWS", 3)
    weights = model.weights._replace(embedding=model.weights.embedding.copy())
    weights.embedding[:, 0] += shut
    texts = [
        f"{generate_language_text('up', n, n).upper()} {generate_language_text('other', n // 3, n)} {generate_language_text('down', 9, n)}"
        for n in (1, 30, 500)
    ]
    predictions_df = identify_languages(
        documents(enumerate(texts)).coalesce(1), LanguageModel(model.languages, weights)
    )
    for text, predicted, score in collect_tuples(
        predictions_df, "text", "lang_pred", "score"
    ):
        expected = reference_probabilities(weights, text)
        assert (predicted, score) == (
            model.languages[expected.argmax()],
            pytest.approx(expected.max(), abs=1e-4),
        )


def test_training_windows_span_full_text_of_every_sampled_row():
    rows = [
        (doc_id, "".join(f"<{doc_id}{section}>" * 300 for section in "abcde"), "xx")
        for doc_id in range(10)
    ]
    windows = [
        row["window"].decode()
        for row in language_id._sample_training_windows(
            documents(rows, LABELLED_DOCS_SCHEMA), 4, 400, 0
        )
    ]
    assert (
        len(windows) == 400
        and len({window.split("<")[1] for window in windows}) == 4 * 5
    )


def test_language_ties_are_broken_alphabetically(model):
    weights = model.weights._replace(
        output=0 * model.weights.output, bias=0 * model.weights.bias
    )
    predictions_df = identify_languages(
        documents([(1, generate_language_text("up", 20, 1))]),
        LanguageModel(model.languages, weights),
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [
        ("down", pytest.approx(1 / 3))
    ]


def test_texts_without_letters_are_undetermined(model):
    rows = [*make_edge_case_rows(), (1, "12 + 30 = 42 😀")]
    predictions = collect_tuples(
        identify_languages(documents(rows), model), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(rows)
    for text, predicted, score in predictions:
        assert (
            (predicted == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )


def test_filter_keeps_high_confidence_texts_in_target_languages(model):
    mixed_text = f"{generate_language_text('up', 100, 1)} {generate_language_text('down', 100, 2)}"
    docs_df = documents(
        [
            (1, generate_language_text("up", 50, 1)),
            (2, generate_language_text("other", 50, 2)),
            (3, mixed_text),
            (4, None),
            (5, "42"),
        ]
    )
    filtered_df = filter_by_predicted_language(
        docs_df, model, ["up", "down"], min_score=0.8
    )
    assert filtered_df.columns == docs_df.columns and collect_tuples(
        filtered_df, "doc_id"
    ) == [(1,)]


def test_model_fitted_on_empty_input_predicts_undetermined():
    empty_model = fit_language_model(documents([], LABELLED_DOCS_SCHEMA))
    assert_same_rows(
        identify_languages(documents([(1, "text")]), empty_model).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert identify_languages(documents([]), empty_model).isEmpty()
    docs_df = documents([(1, "a"), (2, "7"), (3, None)])
    assert collect_tuples(
        filter_by_predicted_language(docs_df, empty_model), "doc_id"
    ) == [(1,)]
    assert filter_by_predicted_language(docs_df, empty_model, ["up"]).isEmpty()
