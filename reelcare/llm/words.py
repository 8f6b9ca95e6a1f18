"""Tokenise blocks of text: split on ASCII whitespace, lowercase A-Z and identify each word by a 63-bit hash."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelcare.llm.arrays import factorize_keys, hash_spans, pack, find_true_runs, unpack
from reelcare.llm.blocks import iter_text_chunks


class Words(NamedTuple):
    """A block's vocabulary of sorted distinct word hashes, its tokens as indices into it, and words per document."""

    vocabulary: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32))


def encode_words(texts: pa.Array) -> tuple[int, bytes]:
    """Tokenise the texts and return the total word count and the packed words."""
    word_hashes, word_counts = [], []
    for data, offsets in iter_text_chunks(texts):
        starts, ends = find_true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        word_hashes.append(hash_spans(lower_ascii(data), starts, ends))
        word_counts.append(np.diff(np.searchsorted(starts, offsets)))
    encoded = pa.array(np.concatenate(word_hashes)).dictionary_encode()
    vocabulary, rank = factorize_keys(encoded.dictionary.to_numpy())
    return len(encoded), pack(
        np.diff(vocabulary, prepend=0),
        rank[encoded.indices.to_numpy()],
        np.concatenate(word_counts),
    )


def decode_words(packed: bytes) -> Words:
    """Decode the words packed by ``encode_words``."""
    vocabulary_deltas, tokens, word_counts = unpack(packed)
    return Words(np.cumsum(vocabulary_deltas), tokens, word_counts)
