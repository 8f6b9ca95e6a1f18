"""Set similarity join with set-relation skipping (Wang, Qin, Lin, Zhang and Chang 2017) for one tile of sets.

Index-level skipping: a token's posting list is split into blocks by set size, each sorted by the token's position
in the set. Within a block the position filter is monotone, so all entries after the first failure are skipped.

Answer-level skipping: a set probes the index with a threshold relaxed by some slack. By the triangle inequality,
its candidates include all matches of any set within that slack of it. Such a set never probes the index; its
overlaps are computed incrementally from the few tokens in which the two sets differ.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from reelcare.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    mark_run_starts,
)

# Maximum Jaccard distance, in percent, at which a set reuses another set's candidates.
SLACK = 10


def find_similar_sets(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    threshold_pct: int,
    component_labels: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index and the indices of all other sets with Jaccard similarity of at least ``threshold_pct``.

    ``sets`` may omit tokens unique to one set, but ``sizes`` must count them. Callers that only need connected
    components can keep ``component_labels`` up to date while iterating to skip pairs within the same component.
    """
    slack = min(SLACK, threshold_pct - 1)
    index = SkipIndex(sets, sizes, threshold_pct - slack)
    processed = np.zeros(len(sets), dtype=bool)
    for probe_id in range(len(sets)):
        if processed[probe_id]:
            continue
        candidates = index.candidates(probe_id)
        if component_labels is not None:
            candidates = candidates[
                (component_labels[candidates] != component_labels[probe_id])
                | (candidates == probe_id)
            ]
        overlaps = index.overlaps(probe_id, candidates)
        within_slack = _reach(
            overlaps,
            sizes[probe_id] + sizes[candidates],
            max(100 - slack, threshold_pct),
        ) | (candidates == probe_id)
        for set_id in candidates[within_slack & ~processed[candidates]]:
            processed[set_id] = True
            set_overlaps = (
                overlaps
                if set_id == probe_id
                else overlaps + index.overlap_change(probe_id, set_id)[candidates]
            )
            yield int(set_id), candidates[
                _reach(set_overlaps, sizes[set_id] + sizes[candidates], threshold_pct)
                & (candidates != set_id)
            ]


class SkipIndex:
    """Inverted index over set prefixes, with tokens ranked rarest first and posting lists blocked by set size."""

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
    ):
        self.sizes, self.percent = sizes, threshold_pct
        self.lengths = np.array([len(tokens) for tokens in sets])
        self.offsets, set_ids = lengths_to_offsets(
            self.lengths
        ), lengths_to_segment_ids(self.lengths)
        _, token_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        rank = np.empty_like(counts)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.tokens = np.sort(set_ids << 32 | rank[token_ids]) & 0xFFFFFFFF
        self.holders = np.sort(self.tokens << 32 | set_ids) & 0xFFFFFFFF
        self.list_lengths = np.sort(counts)
        self.list_starts = lengths_to_offsets(self.list_lengths)

        # Omitted tokens are the rarest, so the stored tokens take the last positions.
        self.positions = ranges(sizes - self.lengths, self.lengths)
        self.in_prefix = 100 * self.positions <= (100 - threshold_pct) * sizes[set_ids]
        entries = np.flatnonzero(self.in_prefix)
        entries = entries[
            np.lexsort(
                (self.positions[entries], sizes[set_ids[entries]], self.tokens[entries])
            )
        ]
        self.entry_set = set_ids[entries]
        is_block_start = mark_run_starts(self.tokens[entries], sizes[self.entry_set])
        self.entry_place = (np.cumsum(is_block_start) - 1) << 32 | self.positions[
            entries
        ]
        self.block_start = np.flatnonzero(is_block_start)
        self.block_token, self.block_size = (
            self.tokens[entries][is_block_start],
            sizes[self.entry_set][is_block_start],
        )

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return the indices of the probe set and all sets that pass the prefix, length and position filters."""
        prefix_indices = self.offsets[probe_id] + np.flatnonzero(
            self.in_prefix[self.offsets[probe_id] : self.offsets[probe_id + 1]]
        )
        first_blocks = np.searchsorted(self.block_token, self.tokens[prefix_indices])
        counts = (
            np.searchsorted(self.block_token, self.tokens[prefix_indices], side="right")
            - first_blocks
        )
        blocks = ranges(first_blocks, counts)
        min_overlap = -(
            -self.percent
            * (self.sizes[probe_id] + self.block_size[blocks])
            // (100 + self.percent)
        )
        max_position = self.block_size[blocks] - min_overlap
        viable = (
            self.sizes[probe_id] - np.repeat(self.positions[prefix_indices], counts)
            >= min_overlap
        ) & (max_position >= 0)
        starts = self.block_start[blocks[viable]]
        ends = np.searchsorted(
            self.entry_place, blocks[viable] << 32 | max_position[viable], side="right"
        )
        is_candidate = np.zeros(len(self.sizes), dtype=bool)
        is_candidate[self.entry_set[ranges(starts, ends - starts)]] = is_candidate[
            probe_id
        ] = True
        return np.flatnonzero(is_candidate)

    def overlaps(self, probe_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Count the stored tokens that each candidate shares with the probe set."""
        in_probe = self._held_by(probe_id)[
            self.tokens[
                ranges(self.offsets[candidate_ids], self.lengths[candidate_ids])
            ]
        ]
        return np.diff(
            lengths_to_offsets(in_probe)[
                lengths_to_offsets(self.lengths[candidate_ids])
            ]
        )

    def overlap_change(self, probe_id: int, set_id: int) -> np.ndarray:
        """Return every set's overlap with ``set_id`` minus its overlap with ``probe_id``."""
        probe_tokens = self._tokens_of(probe_id)
        set_tokens = self._tokens_of(set_id)
        return self._hits(
            set_tokens[~self._held_by(probe_id)[set_tokens]]
        ) - self._hits(probe_tokens[~self._held_by(set_id)[probe_tokens]])

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def _held_by(self, set_id: int) -> np.ndarray:
        token_mask = np.zeros(len(self.list_lengths), dtype=bool)
        token_mask[self._tokens_of(set_id)] = True
        return token_mask

    def _hits(self, tokens: np.ndarray) -> np.ndarray:
        postings = self.holders[
            ranges(self.list_starts[tokens], self.list_lengths[tokens])
        ]
        return np.bincount(postings, minlength=len(self.sizes))


def _reach(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlaps >= threshold_pct * (summed_sizes - overlaps)
