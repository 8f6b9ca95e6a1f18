"""Exact substring deduplication using suffix arrays over bounded-size shards.

A suffix array only finds duplicates within its shard, so identical windows must be co-located. Each window has an
anchor (a minimizer): the half-length substring starting at its minimum hash. Identical windows have identical anchors.
Anchors are counted across the corpus, and windows with a unique anchor cannot be duplicates. The rest are shuffled by
their anchor's partition key (``home``), which identifies one region where it occurs. Adjacent anchors tend to share a
partition key, so text is shuffled in long spans. Each shard covers a set of partition keys.

A skewed (``crowded``) anchor, such as one in a passage found in a third of all documents, would overload its shard.
Its identical spans are first deduplicated and counted. If too many distinct spans remain, they are bisected until
the bytes common to their windows distinguish them. They are then shuffled to the shards like all other spans.
"""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    hash_windows,
    merge_ranges,
    lengths_to_offsets,
    mark_run_starts,
    to_keys,
    find_true_runs,
)
from reelcare.llm.blocks import (
    SLICE_BYTES,
    Messages,
    get_passthrough_columns,
    split_balanced_ranges,
    flatten_texts,
    join_blocks,
    map_blocks,
    total_size,
    to_utf8_bytes,
    write_blocks,
)
from reelcare.llm.suffix_array import permuted_lcp, suffix_array
from reelcare.llm.tally import (
    REQUEST_SCHEMA,
    Columns,
    ShardedAggregator,
    read_responses,
    build_aggregator,
)
from reelcare.operators.joins import union_all
from reelcare.plans.scratch import materialize, release, transient_shuffles
from reelcare.plans.sizing import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
# Bytes of a block per partition key. Together with the anchor frequency limit, this bounds the data sent to each key.
HOME_BYTES = 4096
CROWD = 256
SHARD_BYTES = 1 << 20
# Maximum number of distinct spans of a skewed anchor that may share a partition key.
VARIANTS = 2_048

_UNIQUE, _SHARED, _CROWDED = range(3)
_ROUTED_SCHEMA = "block bigint, kind string, home bigint, lead int, payload binary, size bigint, starts array<bigint>"


def remove_repeated_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte ranges and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``length``-byte substring that also occurs elsewhere, including
    in the same document, overlapping or not. All occurrences are removed, so duplicate rows all become empty; ids,
    null or not, do not affect matching. Matches never cross documents. Null texts are treated as empty, and texts
    shorter than ``length`` are unchanged. A removal may split a multi-byte character. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession
    passthrough = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.length(to_utf8_bytes()).cast("bigint").alias("n_bytes"),
    ]
    with transient_shuffles(spark):
        blocks = write_blocks(docs, passthrough, _compress, BLOCK_BYTES)
        aggregator = build_aggregator(spark, 4 * total_size(blocks) // length)
        requests = map_blocks(
            blocks,
            lambda block: _count_anchors(block, aggregator, length),
            REQUEST_SCHEMA,
        )
        anchors = materialize(
            aggregator.answer(requests, (np.add, np.minimum), _classify_anchors)
        )
        routed = materialize(
            join_blocks(
                blocks,
                {"anchors": anchors},
                lambda *args: _route_spans(*args, length),
                _ROUTED_SCHEMA,
            )
        )
        release(anchors)
        skewed = _split_skewed_spans(routed.filter("kind = 'crowded'"), length)
        repeats = materialize(
            _find_repeated_ranges(
                routed.filter("kind = 'shared'"), union_all(skewed), length
            )
        )
        release(routed)
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return join_blocks(
        blocks,
        {"repeats": repeats},
        lambda *args: _remove_ranges(*args, length),
        schema,
    )


def _split_skewed_spans(spans: DataFrame, length: int) -> list[DataFrame]:
    """Split skewed spans so that identical windows share a ``home`` key with at most ``VARIANTS`` distinct spans.

    The anchor's offset is ``lead`` in a span's first window and decreases by one in each later window. Windows with an
    anchor offset from ``low`` to ``high`` share a common substring, whose hash is their partition key. Bisecting that
    range lengthens the common substring, eventually to the whole window.
    """
    spans = spans.selectExpr(
        "block", "lead", "payload", "starts", "0 AS low", f"{length // 2} AS high"
    )
    balanced = []
    partition_key = F.expr(
        f"xxhash64(low, high, substring(payload, lead - low + 1, {length} - (high - low)))"
    )
    while True:
        spans = materialize(spans.withColumn("home", partition_key))
        distinct_counts = spans.groupBy("home").agg(
            F.count_distinct(F.xxhash64("payload")).alias("count")
        )
        hot_keys = materialize(
            distinct_counts.filter(F.col("count") > VARIANTS).select("home")
        )
        balanced.append(spans.join(hot_keys, "home", "left_anti"))
        if hot_keys.isEmpty():
            return balanced
        spans = _bisect_spans(spans.join(hot_keys, "home"), length)


def _bisect_spans(spans: DataFrame, length: int) -> DataFrame:
    """Bisect each span's ``low`` to ``high`` range and return a sub-span for each half that contains windows."""
    middle = "int((low + high) DIV 2)"
    halves = spans.selectExpr(
        "*", f"stack(2, low, {middle}, {middle} + 1, high) AS (new_low, new_high)"
    )
    halves = halves.selectExpr(
        "*",
        "greatest(lead - new_high, 0) AS skipped",
        "least(lead, new_high) AS first_lead",
        f"greatest(lead + {length} - length(payload), new_low) AS last_lead",
    )
    return halves.filter("first_lead >= last_lead").selectExpr(
        "block",
        "first_lead AS lead",
        f"substring(payload, skipped + 1, first_lead - last_lead + {length}) AS payload",
        "transform(starts, start -> start + skipped) AS starts",
        "new_low AS low",
        "new_high AS high",
    )


def _find_repeated_ranges(
    shared: DataFrame, skewed: DataFrame, length: int
) -> DataFrame:
    """Return rows of ``block``, packed ``ranges`` of duplicate window starts, and their base offsets in ``starts``.

    Results for shared spans are keyed by block. Deduplicated skewed spans get a negative surrogate key, which joins
    their results back to every copy.
    """
    skewed = skewed.withColumn(
        "sender", F.xxhash64("home", "payload").bitwiseOR(-(2**63))
    )
    deduplicated = skewed.groupBy("home", "sender", "payload").agg(
        F.sum(F.size("starts")).alias("copies")
    )
    deduplicated = materialize(
        deduplicated.selectExpr("*", "length(payload) AS size", "0 AS start")
    )
    spans = shared.selectExpr(
        "home",
        "block AS sender",
        "payload",
        "size",
        "1 AS copies",
        "starts[0] AS start",
    )
    spans = spans.unionByName(deduplicated)
    num_shards = max(
        total_size(spans) // SHARD_BYTES + 1, get_shuffle_partitions(spans.sparkSession)
    )
    by_shard = spans.withColumn("shard", F.pmod("home", F.lit(num_shards))).groupBy(
        "shard"
    )
    repeats = materialize(
        by_shard.applyInArrow(
            lambda shard: _find_shard_repeats(shard, length),
            "sender bigint, ranges binary",
        )
    )
    release(deduplicated)
    skewed_repeats = skewed.select("sender", "block", "starts").join(
        repeats.filter("sender < 0"), "sender"
    )
    shared_repeats = repeats.filter("sender >= 0").selectExpr(
        "sender AS block", "array(0L) AS starts", "ranges"
    )
    return shared_repeats.unionByName(skewed_repeats.drop("sender"))


def _compress(texts: pa.Array) -> tuple[int, bytes]:
    data, _ = flatten_texts(texts)
    return len(data), zstandard.ZstdCompressor(level=1).compress(data)


def _decompress_texts(block: dict) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompress(block["content"]), dtype=np.uint8
    )
    return data, lengths_to_offsets(block["docs"].field("n_bytes").to_numpy())


def _anchor_ranges(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the ranges of window starts that share an anchor, with its key and its offset in the first window."""
    anchor_length, results = (length + 1) // 2, []
    num_candidates = length - anchor_length + 1
    ignored_bits = 8 * max(0, 8 - anchor_length)
    for first, last in split_balanced_ranges(offsets, SLICE_BYTES):
        chunk = data[offsets[first] : offsets[last]]
        sizes = np.diff(offsets[first : last + 1])
        minimizers = (
            (sliding_uint64(chunk) << ignored_bits) * ODD_MULTIPLIER >> 32 << 32
        )
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while step := min(width, num_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        window_counts = np.maximum(sizes - length + 1, 0)
        is_valid_start = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([window_counts, sizes - window_counts]).ravel(),
        )
        starts, ends = find_true_runs(
            is_valid_start, np.flatnonzero(mark_run_starts(minimizers))
        )
        anchor_starts = minimizers[starts].astype(np.uint32)
        keys = hash_windows(chunk, anchor_starts, anchor_length)
        results.append(
            (
                starts + offsets[first],
                ends + offsets[first],
                keys,
                anchor_starts - starts,
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _count_anchors(block: dict, aggregator: ShardedAggregator, length: int) -> dict:
    """Build aggregation requests with each anchor's count in the block and its first occurrence's partition key."""
    starts, _, keys, _ = _anchor_ranges(*_decompress_texts(block), length)
    keys, first_indices, anchor_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    partition_keys = (
        to_keys(
            to_keys(np.array([block["block"]])) ^ starts[first_indices] // HOME_BYTES
        )
        >> 24
    )
    return aggregator.ask(block["block"], keys, np.bincount(anchor_ids), partition_keys)


def _classify_anchors(_: int, totals: Columns) -> tuple[Columns, list[int]]:
    """Classify each anchor as unique, shared or skewed, keeping the partition key only for shared anchors."""
    occurrences, partition_keys = totals
    state = np.where(
        occurrences > CROWD, _CROWDED, np.where(occurrences > 1, _SHARED, _UNIQUE)
    )
    return [state, partition_keys * (state == _SHARED)], []


def _route_spans(block: dict, messages: Messages, length: int) -> dict:
    """Return a block's shared spans with partition keys, and its distinct skewed spans with all their start offsets."""
    data, offsets = _decompress_texts(block)
    starts, ends, keys, anchor_offsets = _anchor_ranges(data, offsets, length)
    anchor_ids = np.unique(keys, return_inverse=True)[1]
    state, partition_keys, _ = (
        column[anchor_ids] for column in read_responses(messages["anchors"], 2)
    )

    starts_by_span = defaultdict(list)
    for start, end, anchor_offset in zip(
        *(
            column[state == _CROWDED]
            for column in (starts, ends + length - 1, anchor_offsets)
        )
    ):
        starts_by_span[anchor_offset, data[start:end].tobytes()].append(start)
    rows = [
        ("crowded", None, anchor_offset, text, len(text), span_starts)
        for (anchor_offset, text), span_starts in starts_by_span.items()
    ]

    starts, ends, partition_keys = (
        column[state == _SHARED] for column in (starts, ends, partition_keys)
    )
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (starts[1:] != ends[:-1]) | (
        partition_keys[1:] != partition_keys[:-1]
    )
    for start, end, partition_key in zip(
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]] + length - 1,
        partition_keys[is_boundary[:-1]],
    ):
        rows.append(
            (
                "shared",
                partition_key,
                None,
                data[start:end].tobytes(),
                end - start,
                [start],
            )
        )
    names = ("kind", "home", "lead", "payload", "size", "starts")
    return {
        "block": [block["block"]] * len(rows),
        **{name: [row[i] for row in rows] for i, name in enumerate(names)},
    }


def _find_shard_repeats(shard: pa.Table, length: int) -> pa.Table:
    """Find the duplicate windows within a shard and return the ranges of their start offsets per ``sender``."""
    locations_by_text = defaultdict(list)
    copies = Counter()
    for span in shard.to_pylist():
        locations_by_text[span["payload"]].append((span["sender"], span["start"]))
        copies[span["payload"]] += span["copies"]
    data = np.frombuffer(b"".join(locations_by_text), dtype=np.uint8)
    sizes = np.array([len(text) for text in locations_by_text])
    offsets = lengths_to_offsets(sizes)
    locations = list(locations_by_text.values())
    is_valid_start = np.repeat(offsets[1:], sizes) - np.arange(len(data)) >= length
    occurrences = np.repeat(list(copies.values()), sizes) * is_valid_start

    order = suffix_array(data)
    window_ids = np.empty_like(order)
    window_ids[order] = np.cumsum(permuted_lcp(data, order)[order] < length)
    starts, ends = find_true_runs(
        is_valid_start & (np.bincount(window_ids, occurrences)[window_ids] > 1), offsets
    )

    ranges_by_sender = defaultdict(list)
    for text_index, start, end in zip(
        np.searchsorted(offsets, starts, side="right") - 1, starts, ends
    ):
        for sender, base_offset in locations[text_index]:
            ranges_by_sender[sender].append(
                (
                    base_offset + start - offsets[text_index],
                    base_offset + end - offsets[text_index],
                )
            )
    packed = [
        np.array(sender_ranges, dtype=np.int64).T.tobytes()
        for sender_ranges in ranges_by_sender.values()
    ]
    return pa.table(
        {
            "sender": pa.array(ranges_by_sender, pa.int64()),
            "ranges": pa.array(packed, pa.binary()),
        }
    )


def _remove_ranges(block: dict, messages: Messages, length: int) -> dict:
    (data, offsets), repeats = _decompress_texts(block), [
        np.zeros((2, 0), dtype=np.int64)
    ]
    for row in messages["repeats"]:
        repeats.append(
            np.add.outer(
                np.frombuffer(row["ranges"], dtype=np.int64), row["starts"]
            ).reshape(2, -1)
        )
    starts, ends = np.hstack(repeats)
    is_removed = _range_mask(*merge_ranges(starts, ends + length - 1), len(data))
    starts, ends = find_true_runs(is_removed, offsets)
    run_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    buffers = [
        None,
        pa.py_buffer(offsets - lengths_to_offsets(ends - starts)[run_offsets]),
        pa.py_buffer(data[~is_removed]),
    ]
    deduplicated_texts = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    return {
        **get_passthrough_columns(block),
        "removed": pa.ListArray.from_arrays(run_offsets, runs),
        "kept": deduplicated_texts,
    }


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by the given sorted, disjoint ranges."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
