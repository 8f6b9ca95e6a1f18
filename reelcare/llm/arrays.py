"""NumPy helpers for tasks: ranges, runs, hashes and a compact encoding of integer arrays."""

import io
import struct

import numpy as np
import zstandard

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
KEY_BITS = 63
_CACHED_VALUES = 1 << 15
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    heads = np.zeros(len(columns[0]), dtype=bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values; a run is cut before each position in ``breaks``."""
    joined = np.zeros(len(mask) + 1, dtype=bool)
    joined[1:-1] = mask[1:] & mask[:-1]
    joined[breaks] = False
    return np.flatnonzero(mask & ~joined[:-1]), np.flatnonzero(mask & ~joined[1:]) + 1


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, in order; ranges that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts) + 1, dtype=bool)
    opens[1:-1] = starts[1:] > ends[:-1]
    return starts[opens[:-1]], ends[opens[1:]]


def sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Integer sums of ``values`` for each index from 0 to ``size``."""
    return np.bincount(index, values, size).astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a bijection of 64-bit values that spreads every bit over all others."""
    mixed = values.astype(np.uint64)
    for start in range(0, len(mixed), _CACHED_VALUES):
        part = mixed[start : start + _CACHED_VALUES]
        part ^= part >> 30
        part *= np.uint64(0xBF58476D1CE4E5B9)
        part ^= part >> 27
        part *= np.uint64(0x94D049BB133111EB)
        part ^= part >> 31
    return mixed


def to_keys(values: np.ndarray) -> np.ndarray:
    """Evenly spread, non-negative 63-bit keys for 64-bit values."""
    keys = mix64(values)
    keys >>= 1
    return keys.view(np.int64)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys in ascending order, and the stable permutation that sorts them.

    Sorting numbers is several times faster than sorting indexes, so each key lends its low bits to its index.
    Few hashes agree in all the other bits, and those are put right afterwards.
    """
    index_bits = len(keys).bit_length()
    order = keys & -(1 << index_bits)
    order |= np.arange(len(keys), dtype=np.int32)
    order.sort()
    order &= (1 << index_bits) - 1
    ascending = keys[order]
    if (ascending[1:] < ascending[:-1]).any():
        corrected = np.argsort(ascending, kind="stable")
        return ascending[corrected], order[corrected]
    return ascending, order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the index of each given key among them."""
    ascending, order = sort_keys(keys)
    heads = mark_run_starts(ascending)
    index = np.empty(len(keys), dtype=np.int32)
    index[order] = np.cumsum(heads, dtype=np.int32) - 1
    return ascending[heads], index


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position of a byte array, and its end, the next eight bytes as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A key for the content of each non-empty span of a byte array."""
    lengths = ends - starts
    counts = (lengths + 7) >> 3
    skipped = ranges(0, counts) << 3
    pieces = sliding_uint64(data)[np.repeat(starts, counts) + skipped]
    last = np.cumsum(counts) - 1
    pieces[last] &= _LOW_BYTES[lengths - skipped[last]]
    totals = np.cumsum(mix64(pieces + (skipped + 1).view(np.uint64) * ODD_MULTIPLIER))[
        last
    ]
    return to_keys(np.diff(totals, prepend=np.uint64(0)) + lengths.view(np.uint64))


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A key for the ``length`` bytes at each of the starts."""
    words = sliding_uint64(data)
    state = np.zeros(len(starts), dtype=np.uint64)
    for skipped in range(0, length, 8):
        state = mix64(
            state
            + ODD_MULTIPLIER
            + (words[skipped:][starts] & _LOW_BYTES[min(8, length - skipped)])
        )
    return to_keys(state)


def pack(*columns: np.ndarray) -> bytes:
    """Encode arrays of non-negative integers. Bytes of equal significance are compressed together."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for column in columns:
        column = np.ascontiguousarray(column, dtype="<i8")
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        parts.append(struct.pack("<IB", len(column), width))
        for place in range(width):
            plane = compressor.compress(
                np.ascontiguousarray(column.view(np.uint8)[place::8])
            )
            parts += [struct.pack("<I", len(plane)), plane]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays that ``pack`` was given, as 64-bit integers."""
    decompressor = zstandard.ZstdDecompressor()
    stream = io.BytesIO(packed)
    columns = []
    while header := stream.read(5):
        length, width = struct.unpack("<IB", header)
        column = np.zeros(length, dtype="<i8")
        for place in range(width):
            plane = decompressor.decompress(
                stream.read(*struct.unpack("<I", stream.read(4)))
            )
            column.view(np.uint8)[place::8] = np.frombuffer(plane, dtype=np.uint8)
        columns.append(column)
    return columns
