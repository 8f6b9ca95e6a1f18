"""Exact Jaccard similarity self-join on documents' word-shingle sets, using set-relation skipping.

1. Count shingles across the corpus. A shingle unique to one document cannot be in any intersection, so each set is
   reduced to its size and its shared shingles. Most sets have too few shared shingles to match and are pruned.
2. Deduplicate identical sets into a single node.
3. Apply prefix filtering: similar sets share at least one of their rarest tokens. Each such token's posting list
   picks one member as its bucket key (``host``), so a set is shuffled once per bucket rather than once per token.
4. Join the sets of each bucket in bounded-size tiles with ``skip_join``.

Text is split on ASCII whitespace and A-Z is lowercased; shingles are compared by their 63-bit hashes.
A text shorter than one shingle yields a single shingle. Null or blank text yields an empty set and never matches.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.llm.arrays import (
    ODD_MULTIPLIER,
    factorize_keys,
    lengths_to_offsets,
    ranges,
    mark_run_starts,
    to_keys,
)
from reelcare.llm.blocks import (
    Messages,
    get_passthrough_columns,
    join_blocks,
    map_blocks,
    total_size,
    write_blocks,
)
from reelcare.llm.identity import DOC_KEY, key_columns, keyed
from reelcare.llm.skip_join import find_similar_sets
from reelcare.llm.tally import REQUEST_SCHEMA, read_responses, build_aggregator
from reelcare.llm.words import decode_words, encode_words
from reelcare.operators.components import component_labels
from reelcare.operators.joins import join_derived
from reelcare.operators.numbering import first_per_group
from reelcare.plans.scratch import materialize, release, transient_shuffles

BLOCK_BYTES = 4 << 20
# Target number of shingles per tile. Each set counts as at least MIN_SET_WEIGHT shingles.
TILE_SHINGLES = 1 << 19
MIN_SET_WEIGHT = 1 << 7
# Approximate maximum number of sets in the random tiles used to connect components too large for one tile.
SAMPLED_SETS = 32
# Set-level tables are much smaller than the corpus, so write one file per this many corpus words.
WORDS_PER_FILE = 1 << 24


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Two documents are connected if their Jaccard similarity is at least ``percent``. Duplicate rows each get a result.
    Rows with a null id are matched normally; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    grouped = _with_group_representatives(docs, shingle_words, percent)
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.coalesce("head.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by text hash. Rows with the same id
    and text are deduplicated. Otherwise, texts with no words are always kept.
    """
    grouped = _with_group_representatives(docs, shingle_words, percent)
    duplicates = (
        grouped.filter("head.id_order <> id_order OR head.text_hash <> text_hash")
        .select(*DOC_KEY)
        .distinct()
    )
    tie_breaker = F.to_json(F.col("doc").dropFields("text"))
    return (
        first_per_group(keyed(docs), DOC_KEY, [tie_breaker])
        .join(duplicates, DOC_KEY, "left_anti")
        .select("doc.*")
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all edges ``a < b`` between distinct similar sets, and each row's ``doc_id`` and ``set_id``.

    ``set_id`` may be null for a row with no exact or near duplicate. The edge count is quadratic in the size of a
    group; ``find_near_duplicate_groups`` finds the groups without enumerating every edge.
    """
    with transient_shuffles(docs.sparkSession):
        rows, sets = _build_shingle_sets(docs, shingle_words, percent)
        candidates = _assign_candidate_buckets(sets, percent).withColumns(
            {"settled": F.lit(False), "open_tiles": F.col("tiles")}
        )
    edges = _join_tiles(
        _replicate_to_tile_pairs(candidates), sets, percent, spanning=False
    ).distinct()
    return edges, _with_set_columns(rows, sets.select("digest", "set_id")).select(
        "doc_id", "set_id"
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's key and set size, plus ``head``: the key and id of its group's first document, if any."""
    with transient_shuffles(docs.sparkSession):
        rows, sets = _build_shingle_sets(docs, shingle_words, percent)
        labelled = _repartition_and_materialize(
            _label_connected_components(sets, percent), sets
        )
    representatives = join_derived(
        labelled, labelled.groupBy("label").agg(F.min("first").alias("head")), ["label"]
    )
    return _with_set_columns(rows, representatives.select("digest", "head"))


def _with_set_columns(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Left join ``sets`` on ``digest`` without shuffling the many rows whose join key is null."""
    matched = join_derived(rows, sets, ["digest"])
    return matched.unionByName(rows.filter("digest IS NULL"), allowMissingColumns=True)


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows and the distinct sets with enough shared shingles to match. Their join key is ``digest``."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and percent from 1 to 100")
    passthrough_cols = [F.col("doc_id").cast("bigint").alias("doc_id"), *key_columns()]
    blocks = write_blocks(docs, passthrough_cols, encode_words, BLOCK_BYTES)
    total_words = total_size(blocks)
    aggregator = build_aggregator(docs.sparkSession, total_words)

    def build_count_requests(block: dict) -> dict:
        keys, _, shingle_indices = _deduplicate_shingles(
            block["content"], shingle_words
        )
        return aggregator.ask(
            block["block"], keys, np.bincount(shingle_indices, minlength=len(keys))
        )

    counts = materialize(
        aggregator.answer(
            map_blocks(blocks.drop("docs"), build_count_requests, REQUEST_SCHEMA)
        )
    )
    schema = "doc_id bigint, id_order bigint, text_hash bigint, n_shingles bigint, digest binary, shared array<bigint>"
    reduced = join_blocks(
        blocks,
        {"counts": counts},
        lambda *args: _reduce_sets(*args, shingle_words, percent),
        schema,
    )
    reduced = materialize(reduced)
    release(blocks, counts)
    by_digest = reduced.filter("digest IS NOT NULL").groupBy("digest", "n_shingles")
    sets = by_digest.agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("first"),
        F.first("shared", True).alias("shared"),
    )
    sets = sets.withColumn("set_id", F.monotonically_increasing_id())
    return reduced.drop("shared"), materialize(
        sets.repartition(total_words // WORDS_PER_FILE + 2)
    )


def _deduplicate_shingles(
    content: bytes, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted shingle keys and its distinct (document index, key index) pairs as two arrays."""
    hashes, counts = _hash_shingles(content, shingle_words)
    keys, shingle_indices = factorize_keys(hashes)
    pairs = np.repeat(np.arange(len(counts)) << 32, counts)
    pairs |= shingle_indices
    pairs.sort()
    pairs = pairs[mark_run_starts(pairs)]
    return keys, (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _hash_shingles(content: bytes, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle keys in a block and the shingle count per document. Short texts are zero-padded."""
    vocabulary, tokens, lengths = decode_words(content)
    starts = lengths_to_offsets(lengths + shingle_words)
    word_hashes = np.zeros(starts[-1] + shingle_words, dtype=np.uint64)
    word_hashes[ranges(starts[:-1], lengths)] = vocabulary[tokens]
    rolling_hashes = np.zeros(starts[-1], dtype=np.uint64)
    for shift in range(shingle_words):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    return to_keys(rolling_hashes[ranges(starts[:-1], counts)]), counts


def _reduce_sets(
    block: dict, messages: Messages, shingle_words: int, percent: int
) -> dict:
    """Compute each document's set size and, if it could have a match, a digest of its set.

    Only the first document with each digest in the block stores the set's shared shingles, ordered rarest first.
    """
    keys, doc_indices, shingle_indices = _deduplicate_shingles(
        block["content"], shingle_words
    )
    doc_freq, _ = read_responses(messages["counts"], 1)
    sizes = np.bincount(doc_indices, minlength=len(block["docs"]))
    shared_counts = np.bincount(
        doc_indices[(doc_freq > 1)[shingle_indices]], minlength=len(sizes)
    )
    offsets = lengths_to_offsets(sizes)
    digests = [None] * len(sizes)
    shared_keys = [None] * len(sizes)
    seen = set()
    for i in np.flatnonzero((100 * shared_counts >= percent * sizes) & (sizes > 0)):
        doc_shingles = shingle_indices[offsets[i] : offsets[i + 1]]
        digests[i] = blake2b(keys[doc_shingles], digest_size=16).digest()
        if digests[i] not in seen:
            seen.add(digests[i])
            shared_keys[i] = keys[
                doc_shingles[
                    np.argsort(doc_freq[doc_shingles], kind="stable")[
                        -shared_counts[i] :
                    ]
                ]
            ]
    return {
        **get_passthrough_columns(block),
        "n_shingles": sizes,
        "digest": digests,
        "shared": shared_keys,
    }


def _assign_candidate_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Return (``host``, ``set_id``) pairs with the set's ``weight`` and the bucket's ``tiles`` and ``sets`` counts.

    For two similar sets, the rarest common token falls within a shorter prefix of the smaller set. Only sets with
    the token in that prefix can be the ``host``, so posting lists with no such set are pruned, e.g. for a passage
    shared by otherwise different texts. A positional filter also drops a set from a posting list if the token occurs
    too late in the set to leave enough overlap with even the smallest eligible set.
    """
    size = F.col("n_shingles")
    n_unshared = F.col("n_shingles") - F.size("shared")
    prefix = F.slice(
        "shared",
        1,
        (F.expr(f"n_shingles * {100 - percent} DIV 100") + 1 - n_unshared).cast("int"),
    )
    weight = F.least(
        F.greatest(F.size("shared"), F.lit(MIN_SET_WEIGHT)), F.lit(TILE_SHINGLES)
    )
    prefix_tokens = F.posexplode(prefix).alias("position", "token")
    postings = sets.select(
        "set_id",
        size,
        n_unshared.alias("unshared"),
        weight.alias("weight"),
        prefix_tokens,
    )
    max_overlap = size - F.col("unshared") - F.col("position")

    def can_meet_threshold(other_size: Column) -> Column:
        return max_overlap * (100 + percent) >= (size + other_size) * percent

    token_stats = postings.groupBy("token").agg(
        F.min(F.when(can_meet_threshold(size), F.xxhash64("set_id"))).alias("host"),
        F.min(F.when(can_meet_threshold(size), size)).alias("smallest"),
        F.count("*").alias("members"),
    )
    bucketed = join_derived(
        postings, token_stats.filter("members > 1 AND host IS NOT NULL"), ["token"]
    )
    candidates = (
        bucketed.filter(can_meet_threshold(F.col("smallest")))
        .select("host", "set_id", "weight")
        .distinct()
    )
    tiles = F.ceil(F.sum("weight") / TILE_SHINGLES).alias("tiles")
    return _repartition_and_materialize(
        join_derived(
            candidates,
            candidates.groupBy("host").agg(tiles, F.count("*").alias("sets")),
            ["host"],
        ),
        sets,
    )


def _label_connected_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets with a component ``label`` and no shingles, in roughly linear time even for huge components.

    The first pass joins each set within two random tiles per bucket, which connects a large component with high
    probability. In buckets with multiple tiles, a second pass compares sets outside the largest component with all
    other sets. Pairs within that component are already connected, so skipping them cannot change the result.
    """

    def compute_components(placed: DataFrame, node: str) -> DataFrame:
        return component_labels(
            _join_tiles(placed, sets, percent, node).repartition(len(sets.inputFiles()))
        )

    candidates = _assign_candidate_buckets(sets, percent)
    n_random_tiles = F.expr(
        f"IF(tiles = 1, 1, greatest(2 * tiles - 1, sets DIV {SAMPLED_SETS}))"
    )
    tile_ids = F.array_distinct(
        F.array(*(_hash_to_tile(n_random_tiles, seed) for seed in range(2)))
    )
    sampled = candidates.select("host", "set_id", F.explode(tile_ids).alias("tile"))
    labels = materialize(compute_components(sampled, "set_id").toDF("set_id", "label"))
    labelled = _with_component_labels(sets.drop("shared"), labels)

    multi_tile_candidates = _with_component_labels(
        candidates.filter("tiles > 1"), labels
    )
    component_weights = multi_tile_candidates.groupBy("host", "label").agg(
        F.sum("weight").alias("weight")
    )
    unresolved_buckets = component_weights.groupBy("host").agg(
        F.max(F.struct("weight", "label"))["label"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / TILE_SHINGLES).alias("open_tiles"),
        F.ceil(F.max("weight") / TILE_SHINGLES).alias("settled_tiles"),
    )
    unresolved_buckets = materialize(unresolved_buckets.filter("open_tiles > 0"))
    if unresolved_buckets.isEmpty():
        return labelled
    remaining = multi_tile_candidates.join(unresolved_buckets, "host").withColumns(
        {
            "settled": F.expr("label = largest"),
            "tiles": F.expr("open_tiles + settled_tiles"),
        }
    )
    merged = join_derived(
        labelled,
        compute_components(_replicate_to_tile_pairs(remaining), "label").toDF(
            "label", "merged"
        ),
        ["label"],
        "left",
    )
    return merged.withColumn("label", F.coalesce("merged", "label"))


def _repartition_and_materialize(rows: DataFrame, sets: DataFrame) -> DataFrame:
    return materialize(rows.repartition(len(sets.inputFiles())))


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's component ``label``, defaulting to ``set_id`` for sets with no edges."""
    return join_derived(rows, labels, ["set_id"], "left").withColumn(
        "label", F.coalesce("label", "set_id")
    )


def _hash_to_tile(tiles: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("host", "set_id", F.lit(seed)), tiles)


def _replicate_to_tile_pairs(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate to every tile pair that includes its tile, except pairs of two ``settled`` tiles."""
    tiles = F.col("tiles")
    open_tiles = F.col("open_tiles")
    settled = F.col("settled")
    own_tile = F.when(
        settled, open_tiles + _hash_to_tile(tiles - open_tiles)
    ).otherwise(_hash_to_tile(open_tiles))
    other_tiles = F.sequence(F.lit(0), F.when(settled, open_tiles).otherwise(tiles) - 1)
    paired = candidates.withColumn("own", own_tile).withColumn(
        "other", F.explode(other_tiles)
    )
    return paired.withColumn(
        "tile", F.least("own", "other") * tiles + F.greatest("own", "other")
    )


def _join_tiles(
    placed: DataFrame,
    sets: DataFrame,
    percent: int,
    node: str = "set_id",
    spanning: bool = True,
) -> DataFrame:
    """Return edges (``a``, ``b``) between ``node`` values per tile: a spanning forest if ``spanning``, else all."""

    def join_tile(tile: pa.Table) -> pa.Table:
        members = [tokens.values.to_numpy() for tokens in tile["shared"]]
        find_edges = _find_spanning_edges if spanning else _find_all_edges
        edges = tile["node"].to_numpy()[
            find_edges(members, tile["n_shingles"].to_numpy(), percent)
        ]
        edges = edges[:, edges[0] != edges[1]]
        return pa.table({"a": edges.min(axis=0), "b": edges.max(axis=0)})

    rows = placed.select("host", "tile", "set_id", F.col(node).alias("node"))
    rows = rows.join(sets.select("set_id", "n_shingles", "shared"), "set_id")
    return rows.groupBy("host", "tile").applyInArrow(join_tile, "a bigint, b bigint")


def _find_all_edges(
    members: list[np.ndarray], sizes: np.ndarray, percent: int
) -> np.ndarray:
    matches = find_similar_sets(members, sizes, percent)
    return np.hstack(
        [
            np.broadcast_arrays(set_idx, neighbors[neighbors > set_idx])
            for set_idx, neighbors in matches
        ]
    )


def _find_spanning_edges(
    members: list[np.ndarray], sizes: np.ndarray, percent: int
) -> np.ndarray:
    roots = np.arange(len(sizes))
    for set_idx, neighbors in find_similar_sets(members, sizes, percent, roots):
        merge_mask = np.zeros(len(roots), dtype=bool)
        merge_mask[roots[neighbors]] = True
        roots[merge_mask[roots]] = roots[set_idx]
    return np.stack([np.arange(len(roots)), roots])
