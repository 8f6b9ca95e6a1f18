"""Detect benchmark contamination in documents using word-level edit distance.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one piece exactly.
All texts are scanned for pieces, and only the spans around hits are verified, using Myers' bit-parallel edit
distance (1999). The benchmark is sent to the executors in blocks of bounded size.

Items often share a template, and a piece inside it would produce a hit for every such item. Pieces are therefore
balanced by rarity within the benchmark rather than length, and only spans with enough of the item's words are verified.

Words are lowercased runs of letters, marks and digits, so matching ignores case, punctuation and
whitespace. Each Chinese or Japanese character counts as one word.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelcare.llm.arrays import (
    ODD_MULTIPLIER,
    hash_spans,
    merge_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    mark_run_starts,
    find_true_runs,
)
from reelcare.llm.blocks import (
    SLICE_BYTES,
    split_balanced_ranges,
    flatten_texts,
    to_utf8_bytes,
)
from reelcare.llm.identity import flatten_doc_struct
from reelcare.operators.joins import join_derived, union_all
from reelcare.plans.scratch import materialize

BENCHMARK_BLOCK_BYTES = 16 << 20
# Long pieces are looked up by their rarest words only. Rarity balancing never shrinks a piece below _LEAST_WORDS.
_LOOKUP_WORDS, _LEAST_WORDS = 8, 3
_SIGNATURE_BITS, _WORDS_AT_ONCE = 256, 1 << 18
_FILTER_BITS = 22
# Unicode has no letters above _LETTER_LIMIT. _UNSPACED is the code point range of the ideograph and kana blocks.
_LETTER_LIMIT = 0x323B0
_UNSPACED = (0x2E80, 0x9FFF)

_MATCHES = "array<struct<item_id: bigint, distance: int, start: int, end: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20, min_words: int = 5
) -> DataFrame:
    """Add a ``matches`` column listing each benchmark item found, with its edit ``distance`` and code point offsets.

    ``benchmark`` must have ``item_id`` and ``text``. An item of ``m`` words allows ``m * error_percent // 100``
    word insertions, deletions or substitutions. The closest occurrence is reported, with ties broken by earliest
    end offset. To avoid false positives, an item shorter than ``min_words`` must match the entire text.

    Items and texts that are null or contain no words never match, and items are deduplicated. Ids may be null
    and do not affect matching. Each row's result depends only on its text.
    """
    return flatten_doc_struct(
        _with_benchmark_matches(docs, benchmark, error_percent, min_words),
        {"matches": F.sort_array("matches")},
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20, min_words: int = 5
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    return (
        _with_benchmark_matches(docs, benchmark, error_percent, min_words)
        .filter("size(matches) = 0")
        .select("doc.*")
    )


def closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and its earliest end offset."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_plus = full_mask
    v_minus = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
        h_plus = v_minus | (full_mask & ~(diag_zero | v_plus))
        h_minus = v_plus & diag_zero
        distance += (h_plus >> last_row) - (h_minus >> last_row)
        v_plus = full_mask & (h_minus << 1 | ~(diag_zero | h_plus << 1))
        v_minus = full_mask & diag_zero & h_plus << 1
        if distance < best[0]:
            best = (distance, end)
    return best


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, min_words: int
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), to_utf8_bytes().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    ) // BENCHMARK_BLOCK_BYTES + 1
    nested_df, text = docs.select(F.struct("*").alias("doc")), to_utf8_bytes("doc.text")

    def search_block(block: int) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).collect()
        return _search(_PieceIndex(block_items, error_percent, min_words), text)

    if num_blocks == 1:
        return nested_df.withColumn("matches", search_block(0))
    # Scan once per block so that no task holds more than one index. Only the matches are materialized.
    nested_df = nested_df.withColumn("digest", F.sha2(text, 256))
    matches_df = union_all(
        materialize(nested_df.select("digest", F.explode(search_block(block))))
        for block in range(num_blocks)
    )
    matches_by_digest = matches_df.groupBy("digest").agg(
        F.collect_set("col").alias("matches")
    )
    return join_derived(nested_df, matches_by_digest, ["digest"], "left").withColumn(
        "matches", F.coalesce("matches", F.array())
    )


def _search(index: "_PieceIndex", text: Column) -> Column:
    @F.arrow_udf(_MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for start, end in split_balanced_ranges(flatten_texts(texts)[1], SLICE_BYTES):
            for text_idx, match in index.matches(texts[start:end].to_pylist()):
                matches[start + text_idx].append(match)
        fields = [
            ("item_id", pa.int64()),
            *((name, pa.int32()) for name in ("distance", "start", "end")),
        ]
        return pa.array(matches, pa.list_(pa.struct(fields)))

    return search(text)


class _TokenizedTexts:
    """A tokenized batch of texts: word hashes (``keys``), word offsets, and each text's word range (``bounds``)."""

    def __init__(self, encoded_texts: Sequence[bytes], folding_table: np.ndarray):
        texts = [text.decode(errors="replace") for text in encoded_texts]
        self.origins = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        folded = folding_table.take(code_points, mode="clip")
        cjk_offsets = np.flatnonzero(
            (code_points >= _UNSPACED[0]) & (code_points <= _UNSPACED[1])
        )
        self.starts, self.ends = find_true_runs(
            folded > 0, np.concatenate([self.origins, cjk_offsets, cjk_offsets + 1])
        )
        self.keys = hash_spans(
            folded.view(np.uint8), 2 * self.starts, 2 * self.ends
        ).view(np.uint64)
        self.bounds = np.searchsorted(self.starts, self.origins)


class _PieceIndex:
    """A lookup index over one benchmark block, with pieces sorted by hash."""

    def __init__(self, items: list[Row], error_percent: int, min_words: int):
        self.folding = _build_case_folding_table()
        self.min_words = min_words
        words = _TokenizedTexts([item.text for item in items], self.folding)
        self.ids = [item.item_id for item in items]
        self.keys = words.keys
        self.bounds = words.bounds
        self.sizes = np.diff(self.bounds)
        self.budgets = np.where(
            self.sizes < min_words, 0, self.sizes * error_percent // 100
        )

        self.signatures = np.zeros(len(items) * _SIGNATURE_BITS, dtype=bool)
        self.signatures[
            lengths_to_segment_ids(self.sizes) * _SIGNATURE_BITS
            + _signature_bits(self.keys)
        ] = True

        item_idx, starts, lengths = self._pieces(
            np.where(self.sizes > 0, self.budgets + 1, 0)
        )
        self.lengths = set(lengths.tolist())
        hashes = np.zeros(len(item_idx), dtype=np.uint64)
        for length, ngram_hashes in _hash_ngrams(self.keys, self.lengths):
            hashes[lengths == length] = ngram_hashes[starts[lengths == length]]
        order = np.argsort(hashes)
        self.hashes, self.piece_item, self.piece_start = (
            hashes[order],
            item_idx[order],
            (starts - self.bounds[item_idx])[order],
        )
        self.may_occur = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.may_occur[hashes >> (64 - _FILTER_BITS)] = True

    def matches(self, texts: Sequence[bytes]) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text index, match)`` for every benchmark item found in each text."""
        words = _TokenizedTexts(texts, self.folding)
        for text_idx, item_idx, starts, ends in self._candidates(words):
            pattern = self.keys[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            span_matches = (
                closest_match(pattern, words.keys[start:end].tolist())
                for start, end in zip(starts, ends)
            )
            distance, end, span_start = min(
                (cost, start + end, start)
                for (cost, end), start in zip(span_matches, starts)
            )
            if distance <= self.budgets[item_idx]:
                start = (
                    end
                    - closest_match(
                        pattern[::-1], words.keys[span_start:end][::-1].tolist()
                    )[1]
                )
                offset = words.origins[text_idx]
                yield text_idx, (
                    self.ids[item_idx],
                    distance,
                    words.starts[start] - offset,
                    words.ends[end - 1] - offset,
                )

    def _pieces(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, start position and length of each piece's lookup n-gram.

        The search is exact for any disjoint pieces; these are chosen to split each item's total rarity evenly.
        """
        item_idx = lengths_to_segment_ids(counts)
        piece_idx = ranges(0, counts)
        cum_rarity = np.append(0, np.cumsum(_compute_word_rarity(self.keys)))
        item_start = self.bounds[item_idx]
        item_end = self.bounds[item_idx + 1]

        def to_word_index(piece_pos: np.ndarray) -> np.ndarray:
            return np.searchsorted(
                cum_rarity,
                cum_rarity[item_start]
                + (cum_rarity[item_end] - cum_rarity[item_start])
                * piece_pos
                / counts[item_idx],
            )

        min_lengths = np.minimum(self.sizes[item_idx] // counts[item_idx], _LEAST_WORDS)
        starts = np.minimum(
            to_word_index(piece_idx),
            item_end - (counts[item_idx] - piece_idx) * min_lengths,
        )
        min_offsets = lengths_to_offsets(min_lengths)[:-1]
        starts = np.maximum.accumulate(starts - min_offsets) + min_offsets
        ends = np.minimum(np.append(starts[1:], len(self.keys)), item_end)
        lengths = np.minimum(ends - starts, _LOOKUP_WORDS)
        return (
            item_idx,
            np.clip(
                to_word_index(piece_idx + 0.5) - lengths // 2, starts, ends - lengths
            ),
            lengths,
        )

    def _has_enough_words(
        self,
        words: _TokenizedTexts,
        item_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Check whether each span may share enough words with its item to match within the edit budget."""
        bits = _signature_bits(words.keys)
        lengths = ends - starts
        hit_counts = np.zeros(len(item_idx), dtype=np.int64)
        for batch in starmap(
            slice, split_balanced_ranges(lengths_to_offsets(lengths), _WORDS_AT_ONCE)
        ):
            bit_idx = (
                np.repeat(item_idx[batch] * _SIGNATURE_BITS, lengths[batch])
                + bits[ranges(starts[batch], lengths[batch])]
            )
            hit_counts[batch] = np.diff(
                lengths_to_offsets(self.signatures[bit_idx])[
                    lengths_to_offsets(lengths[batch])
                ]
            )
        return hit_counts >= self.sizes[item_idx] - self.budgets[item_idx]

    def _candidates(
        self, words: _TokenizedTexts
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield the disjoint word ranges to verify for each (text, item) pair with a piece hit."""
        hits = [np.zeros((2, 0), dtype=np.int64)]
        for _, ngram_hashes in _hash_ngrams(words.keys, self.lengths):
            positions = np.flatnonzero(
                self.may_occur[(ngram_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            first_piece = np.searchsorted(self.hashes, ngram_hashes[positions])
            counts = (
                np.searchsorted(self.hashes, ngram_hashes[positions], side="right")
                - first_piece
            )
            hits.append((np.repeat(positions, counts), ranges(first_piece, counts)))
        word_idx, piece_idx = np.hstack(hits)
        text_idx = np.searchsorted(words.bounds, word_idx, side="right") - 1
        item_idx = self.piece_item[piece_idx]
        text_start = words.bounds[text_idx]
        text_end = words.bounds[text_idx + 1]
        aligned_start = word_idx - self.piece_start[piece_idx]
        starts = np.maximum(aligned_start - self.budgets[item_idx], text_start)
        ends = np.minimum(
            aligned_start + self.sizes[item_idx] + self.budgets[item_idx], text_end
        )
        is_eligible = (self.sizes[item_idx] >= self.min_words) | (
            self.sizes[item_idx] == text_end - text_start
        )
        order = np.flatnonzero(
            is_eligible & self._has_enough_words(words, item_idx, starts, ends)
        )
        order = order[np.lexsort((item_idx[order], text_idx[order]))]
        for group in np.split(
            order, np.flatnonzero(mark_run_starts(text_idx[order], item_idx[order]))
        )[1:]:
            yield text_idx[group[0]], item_idx[group[0]], *merge_ranges(
                starts[group], ends[group]
            )


def _hash_ngrams(
    keys: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested n-gram length with the rolling hashes of all n-grams of that length."""
    hashes = np.ones(len(keys) + 1, dtype=np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes[:-1] * ODD_MULTIPLIER + keys[length - 1 :]
        if length in lengths:
            yield length, hashes


def _compute_word_rarity(keys: np.ndarray) -> np.ndarray:
    """Score each word by the inverse count of the most frequent ``_LEAST_WORDS``-gram that covers it."""
    ((_, ngram_hashes),) = _hash_ngrams(keys, {_LEAST_WORDS})
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    max_counts = np.ones(len(keys))
    for shift in range(_LEAST_WORDS):
        window = max_counts[shift : shift + len(ngram_hashes)]
        np.maximum(window, counts[inverse], out=window)
    return 1 / max_counts


def _signature_bits(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) & (_SIGNATURE_BITS - 1)


def _build_case_folding_table() -> np.ndarray:
    """Map each code point to a 16-bit code for its lowercase form, or to 0 if it is a word separator."""
    characters = map(chr, range(_LETTER_LIMIT + 1))
    codes = (
        1 + ord(c.lower()[0]) % 0xFFFF if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(codes, dtype=np.uint16)
