"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of rows. Inference processes each full text in both directions and
classifies every byte; document probabilities are the mean of the per-byte probabilities. Inference needs no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    mark_run_starts,
)
from reelcare.llm.blocks import split_balanced_ranges, flatten_texts, to_utf8_bytes
from reelcare.llm.gru import (
    PADDING,
    Weights,
    init_hidden_states,
    init_weights,
    run_direction,
    to_probabilities,
    train,
)
from reelcare.llm.words import lower_ascii
from reelcare.plans.scratch import materialize, release

UNDETERMINED = "und"
# Truncated backpropagation length. Inference uses windows of the same size and carries hidden state between them.
WINDOW_BYTES = 128
# Long texts are processed in parallel chunks of this many windows until the boundary hidden states converge.
STRETCH_WINDOWS = 32
_CONVERGENCE_TOLERANCE = 1e-5
_TRAINING_WINDOWS = 32
_WINDOWS_AT_ONCE = 1024
_SCORES_AT_ONCE = 1 << 23


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and classifier weights. ``weights`` is None if there was no usable training data."""

    languages: tuple[str, ...]
    weights: Weights | None


def fit_language_model(
    docs: DataFrame,
    *,
    sample_rows: int = 8_000,
    hidden_size: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The sample has at most ``sample_rows`` rows, roughly balanced across languages. Rows are selected by text hash, so
    the model is independent of row order and partitioning. Each row contributes the same number of training windows,
    sampled from anywhere in its text. Training runs for ``steps`` steps, or more if needed to cover the whole sample.
    """
    sample = _sample_training_windows(
        docs, sample_rows, steps * _TRAINING_WINDOWS, seed
    )
    if not sample:
        return LanguageModel((UNDETERMINED,), None)
    languages, labels = np.unique(
        np.array([row["lang"] for row in sample], dtype=object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    weights = init_weights(hidden_size, len(languages), rng)
    batches = _iter_training_batches([row["window"] for row in sample], labels, rng)
    train(weights, batches, -(-len(sample) // _TRAINING_WINDOWS))
    return LanguageModel(tuple(languages), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its mean probability ``score``, and ``coverage``, the fraction of bytes with that label.

    Predictions depend only on the text. Null texts and texts with no letters get ``und`` with score 0, as do all
    texts if the model is untrained. Ties are broken by language sort order.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "coverage")}
    )


def filter_by_predicted_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows, unchanged, predicted to be in ``languages`` (default: any) with a score of at least ``min_score``.

    Texts with no letters are always dropped. If the model is untrained and ``languages`` is None, all others are kept.
    """
    if model.weights is None and languages is None:
        return docs.filter(_has_letter())
    prediction = _predict_language(model)
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _sample_training_windows(
    docs: DataFrame, rows: int, min_windows: int, seed: int
) -> list[dict]:
    """Sample at least ``min_windows`` (``lang``, ``window``) records from the rows with the lowest sampling keys.

    The sampling key ``place`` is uniform between 0 and the language's row count. Windows are extracted on the
    executors, so full texts are never collected to the driver.
    """
    labelled = docs.select(F.col("lang").cast("string").alias("lang"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = (
        labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(rows)
    )
    hashed = labelled.join(F.broadcast(lang_counts), "lang").withColumn(
        "draw", F.xxhash64("text", F.lit(seed))
    )
    hashed = hashed.withColumn(
        "place", (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    )
    candidates = hashed.filter((F.col("place") < rows) & _has_letter())
    sample_keys = materialize(
        candidates.select("place", "lang", "draw")
        .distinct()
        .orderBy("place", "lang", "draw")
        .limit(rows)
    )
    window_ids = F.sequence(
        F.lit(1), F.lit(-(-min_windows // max(sample_keys.count(), 1)))
    )
    sampled = candidates.join(F.broadcast(sample_keys), sample_keys.columns).select(
        "*", F.explode(window_ids).alias("number")
    )
    start = F.pmod(
        F.xxhash64("draw", "number"),
        F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1)),
    )
    windows = sampled.select(
        "draw",
        "number",
        "lang",
        F.substring(to_utf8_bytes(), start.cast("int") + 1, WINDOW_BYTES).alias(
            "window"
        ),
    )
    sample = windows.distinct().toArrow()
    release(sample_keys)
    return (
        sample.sort_by([(name, "ascending") for name in windows.columns])
        .select(["lang", "window"])
        .to_pylist()
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double, coverage double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        probabilities, coverage = _pool_predictions(model, *flatten_texts(texts))
        best_idx = probabilities.argmax(axis=1)
        score = np.minimum(probabilities.max(axis=1), 1)
        labels = pa.array([*model.languages, UNDETERMINED]).take(
            np.where(score > 0, best_idx, len(model.languages))
        )
        columns = [labels, score, coverage[np.arange(len(best_idx)), best_idx]]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "coverage"])

    return predict_batch(F.when(_has_letter(), to_utf8_bytes()).otherwise(F.lit(b"")))


def _pool_predictions(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the mean byte probability and the fraction of bytes assigned to each language, per text."""
    sizes = np.diff(offsets)
    sums = np.zeros((2, len(sizes), len(model.languages)))
    if model.weights is None:
        return sums
    counts = -(-sizes // WINDOW_BYTES)
    for start, end in split_balanced_ranges(
        lengths_to_offsets(counts),
        _SCORES_AT_ONCE // (WINDOW_BYTES * len(model.languages)) + 1,
    ):
        text_ids = start + lengths_to_segment_ids(counts[start:end])
        windows = _extract_windows(
            data,
            offsets[text_ids] + WINDOW_BYTES * ranges(0, counts[start:end]),
            offsets[text_ids + 1],
        )
        for total, window_sums in zip(
            sums, _score_windows(model.weights, windows, counts[start:end])
        ):
            np.add.at(total, text_ids, window_sums)
    return sums / np.maximum(sizes, 1)[:, None]


def _score_windows(
    weights: Weights, windows: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the summed byte probabilities and the number of bytes assigned to each language, per window."""
    shape = len(windows), len(weights.bias)
    forward_scores = np.empty((*shape, WINDOW_BYTES), dtype=weights.bias.dtype)
    sums = np.empty((2, *shape))
    for batch, scores in _iter_direction_scores(weights, 0, windows, counts):
        forward_scores[batch] = scores.T
    for batch, scores in _iter_direction_scores(weights, 1, windows, counts):
        probabilities = to_probabilities(weights, forward_scores[batch] + scores.T)
        valid_mask = (windows[batch] != PADDING)[:, None]
        label_mask = (
            probabilities == probabilities.max(axis=1, keepdims=True)
        ) & valid_mask
        sums[:, batch] = (probabilities * valid_mask).sum(axis=2), label_mask.sum(
            axis=2, dtype=np.int16
        )
    return sums


def _iter_direction_scores(
    weights: Weights, side: int, windows: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (window indices, scores) batches for one direction. Later scores for a window replace earlier ones.

    ``counts`` is the number of windows per text. Each chunk starts from the initial hidden state. Once the preceding
    window is scored, the chunk is recomputed from that window's final state for as long as the propagated state
    changes. The result matches a single sequential pass. If corrections have not converged after one more chunk,
    they continue one window per text at a time.
    """
    step, positions = (1, -1)[side], ranges(0, counts)
    n_before, n_after = (positions, np.repeat(counts, counts) - 1 - positions)[::step]
    in_states = init_hidden_states(weights, len(windows))[side]
    pending = n_before % STRETCH_WINDOWS == 0
    in_states[~pending], iterations = np.inf, 0
    while len(ready := np.flatnonzero(pending)[::step]):
        if (iterations := iterations + 1) > 2 * STRETCH_WINDOWS:
            ready = ready[mark_run_starts(ready - positions[ready])]
        pending[ready] = False
        for batch in np.array_split(ready, -(-len(ready) // _WINDOWS_AT_ONCE)):
            scores, out_states = run_direction(
                weights,
                side,
                windows[batch].T.astype(np.int64, order="C"),
                in_states[batch],
            )
            yield batch, scores
            next_windows = batch[n_after[batch] > 0] + step
            out_states = out_states[n_after[batch] > 0]
            changed = (
                np.abs(out_states - in_states[next_windows]).max(axis=1)
                > _CONVERGENCE_TOLERANCE
            )
            in_states[next_windows[changed]], pending[next_windows[changed]] = (
                out_states[changed],
                True,
            )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row per byte range, ASCII-lowercased and padded or truncated to ``WINDOW_BYTES``."""
    min_start = starts.min(initial=len(data))
    padded = np.pad(
        lower_ascii(data[min_start : ends.max(initial=0)]), (0, WINDOW_BYTES)
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[
        starts - min_start
    ]
    return np.where(
        np.arange(WINDOW_BYTES) < (ends - starts)[:, None], windows, np.int16(PADDING)
    )


def _iter_training_batches(
    sample: list[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield shuffled batches covering the whole sample. Some windows are truncated to also train on short texts."""
    data = np.frombuffer(b"".join(sample), dtype=np.uint8)
    offsets = lengths_to_offsets([len(window) for window in sample])
    for batch in np.resize(
        rng.permutation(len(sample)),
        (-(-len(sample) // _TRAINING_WINDOWS), _TRAINING_WINDOWS),
    ):
        starts = offsets[batch]
        lengths = rng.integers(WINDOW_BYTES // 8, 3 * WINDOW_BYTES, size=len(batch))
        yield _extract_windows(
            data, starts, np.minimum(offsets[batch + 1], starts + lengths)
        ).T, labels[batch]
