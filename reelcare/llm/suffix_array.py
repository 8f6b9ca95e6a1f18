"""Per-shard suffix arrays using SA-IS (Nong, Zhang and Chan 2009), and longest common prefix (LCP) arrays."""

from itertools import chain

import numpy as np

from reelcare.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    ranges,
    mark_run_starts,
)

# Up to this alphabet size, buckets are large enough for vectorised induced sorting.
SMALL_ALPHABET = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a string of non-negative integers, in lexicographic order.

    The first induced sort orders the leftmost S-type (LMS) substrings. If their ranks are unique, they are already in
    suffix order; otherwise the string of ranks is sorted recursively. A second induced sort places all other suffixes.
    """
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.concatenate([[True], is_s_type[:-1]])
    seeds = lms_positions = np.flatnonzero(is_lms)
    if len(lms_positions) > 1:
        _, s_suffixes = _induced_sort(
            text,
            is_s_type,
            lms_positions[np.argsort(text[lms_positions], kind="stable")],
        )
        seeds = s_suffixes[is_lms[s_suffixes]]
        ranks = _rank_lms_substrings(
            text, lms_positions, (np.cumsum(is_lms) - 1)[seeds]
        )
        if ranks.max() + 1 < len(ranks):
            seeds = lms_positions[suffix_array(ranks)]
    order = np.concatenate(_induced_sort(text, is_s_type, seeds))
    return order[np.argsort(text[order], kind="stable")]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each byte position, the LCP length of its suffix and the preceding suffix in ``order``.

    Only irreducible values are computed by direct comparison (Kärkkäinen, Manzini and Puglisi 2009); every other
    value is one less than the value at the previous position.
    """
    predecessors = np.empty(len(data), dtype=np.int64)
    predecessors[order] = np.concatenate([[len(data)], order[:-1]])
    irreducible = np.ones(len(data), dtype=bool)
    irreducible[1:] = (predecessors[1:] != predecessors[:-1] + 1) | (
        data[:-1] != data[predecessors[1:] - 1]
    )
    starts = np.flatnonzero(irreducible)
    match_ends = starts + _common_prefix_lengths(data, starts, predecessors[starts])
    return np.repeat(match_ends, np.diff(starts, append=len(data))) - np.arange(
        len(data)
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes (smaller than the next suffix). The last is L-type, as it exceeds the empty suffix."""
    starts = np.flatnonzero(mark_run_starts(text))
    return np.repeat(
        np.append(text[starts[:-1]] < text[starts[1:]], False),
        np.diff(starts, append=len(text)),
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L-type and S-type suffixes, each in the ascending order induced by the seeds."""
    l_suffixes = _scan_buckets(text, ~is_s_type, seeds)
    return (
        l_suffixes,
        _scan_buckets(text.max() - text, is_s_type, l_suffixes[::-1])[::-1],
    )


def _scan_buckets(
    symbols: np.ndarray, type_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, appending each suffix's left neighbour to its own bucket if in ``type_mask``."""
    alphabet_size = int(symbols.max()) + 1
    induced_counts, seed_counts = (
        np.bincount(symbols[selector], minlength=alphabet_size)
        for selector in (type_mask, seeds)
    )
    starts = lengths_to_offsets(induced_counts + seed_counts)[:-1]
    slots = np.empty(induced_counts.sum() + len(seeds), dtype=np.int64)
    next_free = starts.copy()
    slots[ranges(starts + induced_counts, seed_counts)] = seeds
    left_bucket = np.concatenate(
        [[-1], np.where(type_mask, symbols, np.int32(-1))], dtype=np.int32
    )

    if alphabet_size > SMALL_ALPHABET:
        slots_view = memoryview(slots)
        next_free_view = memoryview(next_free)
        left_bucket_view = memoryview(left_bucket)
        for suffix in chain([len(symbols)], slots_view):
            if (bucket := left_bucket_view[suffix]) >= 0:
                slots_view[next_free_view[bucket]] = suffix - 1
                next_free_view[bucket] += 1
        return slots[ranges(starts, induced_counts)]

    # All suffixes before the first empty slot are final, so they can be scanned in one batch.
    batch, scan_offset = np.array([len(symbols)]), 0
    while len(batch):
        induced = batch[left_bucket[batch] >= 0] - 1
        buckets = symbols[induced].astype(np.uint8)
        counts = np.bincount(buckets, minlength=alphabet_size)
        slots[ranges(next_free, counts)] = induced[np.argsort(buckets, kind="stable")]
        next_free += counts
        first_empty = next_free[next_free < starts + induced_counts].min(
            initial=len(slots)
        )
        batch = slots[scan_offset:first_empty]
        scan_offset = first_empty
    return slots[ranges(starts, induced_counts)]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return dense ranks of the substrings between consecutive LMS positions, given their sorted ``order``."""
    # The last substring reaches the end of the text and is always unique, so it gets a sentinel length of 0.
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    mismatches = (
        text[ranges(starts[same_length], lengths[same_length])]
        != text[ranges(starts[same_length + 1], lengths[same_length])]
    )
    is_new = np.ones(len(order), dtype=bool)
    is_new[same_length + 1] = (
        np.diff(
            lengths_to_offsets(mismatches)[lengths_to_offsets(lengths[same_length])]
        )
        > 0
    )
    ranks = np.empty(len(order), dtype=np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions, comparing chunks of doubling size."""
    words = sliding_uint64(data)
    max_lcp = len(data) - np.maximum(left, right)
    lcp, active, chunk_size = (
        np.zeros(len(left), dtype=np.int64),
        np.arange(len(left)),
        8,
    )
    while len(active):
        offsets = lcp[active, None] + np.arange(0, chunk_size, 8)
        left_words, right_words = (
            words[np.minimum(side[active, None] + offsets, len(data))]
            for side in (left, right)
        )
        all_equal = (left_words == right_words).all(axis=1)
        lcp[active] += np.where(
            all_equal,
            chunk_size,
            ((left_words ^ right_words).view(np.uint8) != 0).argmax(axis=1),
        )
        active, chunk_size = (
            active[all_equal & (lcp[active] < max_lcp[active])],
            2 * chunk_size,
        )
    return np.minimum(lcp, max_lcp)
