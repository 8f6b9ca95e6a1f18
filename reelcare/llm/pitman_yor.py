"""Document scoring with a hierarchical Pitman-Yor bigram model (Teh 2006) trained on the whole corpus.

This module uses Chinese restaurant process terminology. Each context word has a restaurant whose customers are
the tokens that follow it and whose dishes are their word types. Each table contributes one customer to the shared
parent (unigram) restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.

A Gibbs sweep has two phases. First, each document block resamples the table counts of the bigrams it owns. Then
each vocabulary shard sums those counts, resamples the parent and draws one gamma weight per restaurant and per
dish. Bigrams are conditionally independent given these weights, so no task has to hold an entire restaurant, even
for the most frequent word. The strength (concentration) of the bigram restaurants, which controls how closely they
follow the parent, is resampled after each sweep. Random numbers are hashes of the bigram and sweep, so task retries
are deterministic and every block can reproduce the table counts of the bigrams it scores. Words and bigrams are
identified by 63-bit hashes.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    mark_run_starts,
    sort_keys,
    sum_by,
    to_keys,
    unpack,
)
from reelcare.llm.blocks import (
    Messages,
    get_passthrough_columns,
    join_blocks,
    map_blocks,
    total_size,
    write_blocks,
)
from reelcare.llm.seating import sample_table_counts
from reelcare.llm.tally import (
    REQUEST_SCHEMA,
    Columns,
    ShardedAggregator,
    grand_totals,
    read_responses,
    build_aggregator,
)
from reelcare.llm.words import decode_words, encode_words
from reelcare.plans.scratch import materialize, release, transient_shuffles

# Every sweep shuffles each block's vocabulary, so blocks are as large as a task can comfortably hold.
BLOCK_BYTES = 12 << 20
UNIGRAM_SMOOTHING = 0.1
# Candidate strengths for the bigram restaurants, with a uniform prior.
STRENGTHS = 2.0 ** np.arange(-2, 26)
# Gamma weights are quantised to integers on a log scale before they are sent to the blocks.
_LEAST_WEIGHT, _STEPS_PER_NAT = 1e-9, 32
# Blocks need a sweep's seating counts if it is retained as a sample, and its weights if another sweep follows.
_SEATING = slice(3)
_WEIGHTS = slice(3, None)
_SEATING_AND_WEIGHTS = slice(None)
_PARENT, _STRENGTH, _FIRST_SHARD = range(3)

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    *,
    discount: float = 0.75,
    strength: float = 10.0,
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (the words plus one end token), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (from a smoothed unigram model), ``score`` and ``perplexity``.
    Scores are log10 probabilities; each token's probability is averaged over ``samples`` sweeps after ``burn_in``.
    ``strength`` is the parent restaurant's strength and the initial value for the bigram restaurants.

    Null or blank text consists of the end token only. All rows are counted and scored, including duplicates and
    rows without an id. With no training data, every token is the unknown word and has probability 1. Other columns
    are ignored. Text is never truncated. The job fails only if a document has so many distinct words (tens of
    millions) that two word indexes and a document index within its block no longer fit in 63 bits.
    """
    if not (0 < discount < 1 and strength > 0 and burn_in >= 0 and samples > 0):
        raise ValueError(
            "need 0 < discount < 1, strength > 0, burn_in >= 0 and samples > 0"
        )
    spark = docs.sparkSession
    held_out = F.lit(False) if training is None else ~training.eqNullSafe(True)
    with transient_shuffles(spark):
        passthrough_cols = [
            F.col("doc_id").cast("bigint").alias("doc_id"),
            held_out.alias("held_out"),
        ]
        blocks = write_blocks(docs, passthrough_cols, encode_words, BLOCK_BYTES)
        bigram_aggregator = build_aggregator(spark, total_size(blocks))
        requests = map_blocks(
            blocks,
            lambda block: _count_bigrams(block, bigram_aggregator),
            REQUEST_SCHEMA,
        )
        bigram_counts = materialize(bigram_aggregator.answer(requests))
        sweep_stats = join_blocks(
            blocks,
            {"bigrams": bigram_counts},
            _build_sweep_stats,
            "block bigint, size bigint, content binary",
        )
        sweep_stats = materialize(sweep_stats)
        word_aggregator = build_aggregator(spark, total_size(sweep_stats))
        requests = map_blocks(
            sweep_stats,
            lambda block_stats: _count_words(block_stats, word_aggregator),
            REQUEST_SCHEMA,
        )
        word_counts = materialize(
            word_aggregator.answer(
                requests, finish=lambda _, n: (n, [np.sum(n), np.count_nonzero(n)])
            )
        )
        train_tokens, vocabulary_size = map(int, grand_totals(word_counts, 2))

        chain = [
            _run_sweep(
                sweep_stats,
                word_aggregator,
                Sweep(discount, strength, strength, vocabulary_size, seed),
                None,
                _WEIGHTS,
            )
        ]
        for response_slice in (
            [_WEIGHTS] * burn_in + [_SEATING_AND_WEIGHTS] * (samples - 1) + [_SEATING]
        ):
            chain.append(
                _run_sweep(sweep_stats, word_aggregator, *chain[-1], response_slice)
            )
            if len(chain) > samples + 1:
                release(chain.pop(0)[1])
        release(sweep_stats)

    sweeps = [sweep for sweep, _ in chain]
    messages = {"bigrams": bigram_counts, "words": word_counts} | {
        sweep.topic: states for sweep, states in chain
    }
    scores = join_blocks(
        blocks,
        messages,
        lambda *args: _score_block(*args, sweeps, train_tokens),
        _SCORES_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


@dataclass(frozen=True)
class Sweep:
    """Model parameters and parent restaurant totals after Gibbs sweep ``number``."""

    discount: float
    strength: float
    parent_strength: float
    vocabulary_size: int
    seed: int
    number: int = 0
    parent_customers: int = 0
    parent_tables: int = 0

    @property
    def topic(self) -> str:
        return f"sweep {self.number}"

    def seating(self, messages: Messages) -> Columns:
        """Return the parent customer count, parent table count and context table count of each word in a block."""
        return read_responses(messages[self.topic], 3)[:3]

    def parent_probability(self, table_mass: np.ndarray) -> np.ndarray:
        """Return the parent's predictive probability of each dish, given the total weight of its tables."""
        base_mass = (self.parent_strength + self.discount * self.parent_tables) / (
            self.vocabulary_size + 1
        )
        return (table_mass + base_mass) / (self.parent_strength + self.parent_customers)

    def reseat(
        self,
        messages: Messages,
        words: np.ndarray,
        pairs: Columns,
        customers: np.ndarray,
    ) -> np.ndarray:
        """Sample the next sweep's table counts for bigrams given as context and dish indexes into ``words``."""
        (context, dish), (*_, dish_weight, restaurant_weight, _) = (
            pairs,
            read_responses(messages[self.topic], 2),
        )
        new_table_weight = self.discount * _dequantise_weights(restaurant_weight)
        weights = (
            new_table_weight[context]
            * self.parent_probability(_dequantise_weights(dish_weight))[dish]
        )
        keys = _bigram_keys(words, context, dish)
        return sample_table_counts(
            customers, weights, self.discount, keys, self.seed, self.number
        )

    def reseat_parent(
        self, shard: int, customers: np.ndarray, tables: np.ndarray
    ) -> Columns:
        """Sample a shard's next seating counts and weights from each word's table counts as a dish and as a context."""
        rng = self._random(_FIRST_SHARD + shard)
        shape = self.parent_strength / self.discount
        # The parent's table count is unknown before the first sweep, so use the lower bound of one table per word.
        new_table_weight = self._random(_PARENT).gamma(
            shape + max(self.parent_tables, self.vocabulary_size)
        )
        weights = np.full(
            len(customers),
            self.discount * new_table_weight / (self.vocabulary_size + 1),
        )
        parent_tables = sample_table_counts(
            customers,
            weights,
            self.discount,
            rng.integers(2**63, size=len(customers)),
            0,
        )
        dish_weight = rng.gamma(customers - self.discount * parent_tables)
        restaurant_weight = rng.gamma(self.strength / self.discount + tables)
        return [
            customers,
            parent_tables,
            tables,
            _quantise_weights(dish_weight),
            _quantise_weights(restaurant_weight),
        ]

    def strength_evidence(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return the log likelihood of each value in ``STRENGTHS``, given per-restaurant customer and table counts."""
        return _log_rising_factorial(
            STRENGTHS / self.discount, tables
        ) - _log_rising_factorial(STRENGTHS, customers)

    def followed_by(
        self, customers: float, tables: float, *log_likelihoods: float
    ) -> "Sweep":
        """Build the next sweep from its parent totals, sampling a new strength from the log likelihoods."""
        strength = STRENGTHS[
            np.argmax(
                log_likelihoods + self._random(_STRENGTH).gumbel(size=len(STRENGTHS))
            )
        ]
        totals = {"parent_customers": int(customers), "parent_tables": int(tables)}
        return replace(self, number=self.number + 1, strength=strength, **totals)

    def _random(self, stream: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.number, stream])


def _run_sweep(
    sweep_stats: DataFrame,
    aggregator: ShardedAggregator,
    prev_sweep: Sweep,
    states: DataFrame | None,
    response_slice: slice,
) -> tuple[Sweep, DataFrame]:
    """Run the next sweep and return it with its word states. Table counts are initialised to ``customers ** discount``."""

    def resample_block(block_stats: dict, messages: Messages | None = None) -> dict:
        word_deltas, counts, dish_tables, context_tables, context, dish, customers = (
            unpack(block_stats["content"])
        )
        words = np.cumsum(word_deltas)
        if messages is None:
            tables = np.floor(customers**prev_sweep.discount)
        else:
            tables = prev_sweep.reseat(messages, words, [context, dish], customers)
        dish_tables = dish_tables + sum_by(dish, tables, len(words))
        context_tables = context_tables + sum_by(context, tables, len(words))
        return aggregator.ask(
            block_stats["block"], words, dish_tables, context_tables, counts
        )

    def resample_shard(shard: int, totals: Columns) -> tuple[Columns, list[float]]:
        dish_tables, context_tables, counts = totals
        columns = prev_sweep.reseat_parent(shard, dish_tables, context_tables)
        return columns[response_slice], [
            columns[0].sum(),
            columns[1].sum(),
            *prev_sweep.strength_evidence(counts, context_tables),
        ]

    if states is None:
        requests = map_blocks(sweep_stats, resample_block, REQUEST_SCHEMA)
    else:
        requests = join_blocks(
            sweep_stats, {prev_sweep.topic: states}, resample_block, REQUEST_SCHEMA
        )
    responses = materialize(aggregator.answer(requests, [np.add] * 3, resample_shard))
    return (
        prev_sweep.followed_by(*grand_totals(responses, 2 + len(STRENGTHS))),
        responses,
    )


class _Bigrams:
    """A block's distinct bigrams, sorted by ``context`` and ``dish``, with each occurrence's document index in ``texts``.

    Word 0 marks the start and end of a document. Each token's context, dish and document index are packed into a
    single integer, so a plain sort groups tokens by bigram.
    """

    def __init__(self, block: dict):
        vocabulary, tokens, lengths = decode_words(block["content"])
        self.words = np.append(0, vocabulary)
        self.lengths = lengths + 1
        word_bits = len(vocabulary).bit_length()
        text_bits = (len(lengths) - 1).bit_length()
        if 2 * word_bits + text_bits > 63:
            raise ValueError("a text has more distinct words than a task can hold")
        stream = np.insert(tokens + 1, lengths_to_offsets(lengths), 0)
        tokens = (
            stream[:-1] << word_bits | stream[1:]
        ) << text_bits | lengths_to_segment_ids(self.lengths)
        tokens.sort()
        self.texts = tokens & (1 << text_bits) - 1
        tokens >>= text_bits
        self.starts = np.flatnonzero(mark_run_starts(tokens))
        distinct = tokens[self.starts]
        self.context = distinct >> word_bits
        self.dish = distinct & (1 << word_bits) - 1
        self.keys, self.by_key = sort_keys(
            _bigram_keys(self.words, self.context, self.dish)
        )

    def answers(self, messages: Messages) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's corpus-wide customer count and whether this block owns it."""
        (customers, is_owned), packed = read_responses(
            messages["bigrams"], 1
        ), np.empty_like(self.by_key)
        packed[self.by_key] = customers << 1 | is_owned
        return packed >> 1, packed & 1 > 0

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-bigram values over the tokens of each document."""
        return np.bincount(
            self.texts, np.repeat(values, np.diff(self.starts, append=len(self.texts)))
        )


def _count_bigrams(block: dict, aggregator: ShardedAggregator) -> dict:
    bigrams = _Bigrams(block)
    is_training = ~block["docs"].field("held_out").to_numpy(zero_copy_only=False)
    counts = np.diff(
        lengths_to_offsets(is_training[bigrams.texts])[
            np.append(bigrams.starts, len(bigrams.texts))
        ]
    )
    return aggregator.ask(block["block"], bigrams.keys, counts[bigrams.by_key])


def _build_sweep_stats(block: dict, messages: Messages) -> dict:
    """Pack sweep statistics for the bigrams a block owns. Singletons always have one table, so they are pre-aggregated."""
    bigrams = _Bigrams(block)
    customers, is_owned = bigrams.answers(messages)
    n_words = len(bigrams.words)
    is_singleton = is_owned & (customers == 1)
    is_repeated = is_owned & (customers > 1)
    content = pack(
        np.diff(bigrams.words, prepend=0),
        sum_by(bigrams.dish, customers * is_owned, n_words),
        *(
            np.bincount(word_idx[is_singleton], minlength=n_words)
            for word_idx in (bigrams.dish, bigrams.context)
        ),
        *(column[is_repeated] for column in (bigrams.context, bigrams.dish, customers)),
    )
    return {"block": [block["block"]], "size": [n_words], "content": [content]}


def _count_words(block_stats: dict, aggregator: ShardedAggregator) -> dict:
    word_deltas, counts, *_ = unpack(block_stats["content"])
    return aggregator.ask(block_stats["block"], np.cumsum(word_deltas), counts)


def _score_block(
    block: dict, messages: Messages, sweeps: list[Sweep], train_tokens: int
) -> dict:
    bigrams, (counts, _) = _Bigrams(block), read_responses(messages["words"], 1)
    unigram_probs = (counts + UNIGRAM_SMOOTHING) / (
        train_tokens + UNIGRAM_SMOOTHING * (sweeps[0].vocabulary_size + 1)
    )
    return {
        **get_passthrough_columns(block),
        "n_tokens": bigrams.lengths,
        "n_known": bigrams.sum_by_text((counts > 0)[bigrams.dish]).astype(np.int64),
        "train_tokens": np.full(len(bigrams.lengths), train_tokens),
        "base_score": bigrams.sum_by_text(np.log10(unigram_probs)[bigrams.dish]),
        "score": bigrams.sum_by_text(
            np.log10(_mean_probabilities(bigrams, counts, messages, sweeps))
        ),
    }


def _mean_probabilities(
    bigrams: _Bigrams, counts: np.ndarray, messages: Messages, sweeps: list[Sweep]
) -> np.ndarray:
    """Return each bigram's predictive probability, averaged over all the given sweeps except the first."""
    context, dish, (customers, _) = (
        bigrams.context,
        bigrams.dish,
        bigrams.answers(messages),
    )
    repeated_idx = np.flatnonzero(customers > 1)
    discounted_counts = (1 - sweeps[0].discount) * (customers == 1)
    pairs = [context[repeated_idx], dish[repeated_idx]]
    customers = customers[repeated_idx]
    probability_sum = np.zeros(len(dish))
    for prev_sweep, sweep in pairwise(sweeps):
        discounted_counts[repeated_idx] = (
            customers
            - sweep.discount
            * prev_sweep.reseat(messages, bigrams.words, pairs, customers)
        )
        parent_customers, parent_tables, context_tables = sweep.seating(messages)
        probability = sweep.parent_probability(
            parent_customers - sweep.discount * parent_tables
        )[dish]
        probability *= (sweep.strength + sweep.discount * context_tables)[context]
        probability += discounted_counts
        # Every token has exactly one successor, so a word's count equals its restaurant's customer count.
        probability /= (sweep.strength + counts)[context]
        probability_sum += probability
    return probability_sum / (len(sweeps) - 1)


def _bigram_keys(
    words: np.ndarray, context: np.ndarray, dish: np.ndarray
) -> np.ndarray:
    words = words.view(np.uint64)
    return to_keys((words * ODD_MULTIPLIER)[context] + words[dish])


def _log_rising_factorial(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each base, sum its log rising factorials over all ``lengths``."""
    lengths, counts = np.unique(lengths, return_counts=True)
    log_gamma = np.vectorize(math.lgamma)
    return (log_gamma(bases[:, None] + lengths) - log_gamma(bases[:, None])) @ counts


def _quantise_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(
        _STEPS_PER_NAT * np.log(np.maximum(weights / _LEAST_WEIGHT, 1))
    ).astype(np.int64)


def _dequantise_weights(quantised: np.ndarray) -> np.ndarray:
    return _LEAST_WEIGHT * np.exp(quantised / _STEPS_PER_NAT)
