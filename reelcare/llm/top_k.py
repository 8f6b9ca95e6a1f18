"""Exact top-k maximum inner product search using cover trees over the queries and the candidates.

The top level of the trees is distributed: every vector is assigned to the *cell* of its nearest pivot, which has a
centre and a covering radius. Each query cell first probes one promising candidate block to get a lower bound on its
kth score. Cell pairs that cannot reach that bound are pruned before the shuffle. The remaining pairs are split into
blocks by a hash of the id, which avoids skew even when a third of all vectors are equal, and ``cover_tree`` builds and
searches the lower levels per block pair. Neither side is broadcast, and a block pair returns only ``k`` rows per query.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.llm.arrays import lengths_to_segment_ids, ranges
from reelcare.llm.cover_tree import (
    NO_SCORE,
    SCORE_LIMITS,
    DualTreeSearch,
    compute_score_bounds,
)
from reelcare.operators.numbering import top_per_group
from reelcare.plans.scratch import materialize, release

# Target number of vector components per block. Each vector counts as at least MIN_DIMENSION components.
BLOCK_COMPONENTS = 1 << 19
MIN_DIMENSION = 64
# Pivots are selected from a block-sized sample. They affect how much is pruned, never the results.
CELLS_PER_BLOCK = 4
MAX_CELLS = 1_024


class _Cells(NamedTuple):
    """Vectors with their assigned ``cell``, plus per-cell count (``vectors``), size in blocks (``load``) and radius."""

    rows: DataFrame
    vectors: np.ndarray
    load: np.ndarray
    radius: np.ndarray


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Quantise each component to ``floor(scale * x)``; null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties are broken by lower
    id, and a query never matches its own id. Shorter and empty vectors are zero-padded. Rows are deduplicated by
    id, keeping the minimum vector. Rows with a null id, vector or component are dropped. Vectors may be of any
    magnitude; the search fails only if a score in the result overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    pivots = _select_pivots(candidates)
    query_cells = _assign_cells(queries, pivots)
    candidate_cells = _assign_cells(candidates, pivots)
    pair_mask = np.outer(query_cells.vectors > 0, candidate_cells.vectors > 0)
    if pair_mask.sum() > 1:
        upper_bounds = compute_score_bounds(
            pivots, query_cells.radius, pivots, candidate_cells.radius
        )
        pair_mask &= (
            upper_bounds
            >= _kth_score_lower_bounds(query_cells, candidate_cells, pivots, k)[:, None]
        )
    top_k = _search(query_cells, candidate_cells, pair_mask, k)
    score = F.col("score")
    overflow = F.raise_error(
        F.format_string(
            "the score of vectors %d and %d overflows 64 bits", "query_id", "vec_id"
        )
    )
    checked_score = (
        F.when(score.isin(*SCORE_LIMITS), overflow).otherwise(score).alias("score")
    )
    return top_k.select(
        "query_id", F.col("row_no").cast("int").alias("rank"), "vec_id", checked_score
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid vectors, deduplicate by id and add ``load``, the fraction of a block that each vector occupies."""
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    vectors = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    load = F.greatest(F.size("vector"), F.lit(MIN_DIMENSION)) / BLOCK_COMPONENTS
    return materialize(vectors.withColumn("load", load))


def _select_pivots(candidates: DataFrame) -> np.ndarray:
    """Select pivots by farthest-first traversal of a sample; use only the origin if the candidates fit in one block."""
    num_blocks = candidates.agg(F.sum("load")).first()[0] or 0
    uniform_hash = F.xxhash64("vec_id", F.lit("pivot")) / 2.0**64 + 0.5
    if num_blocks <= 1 or not len(
        sample := candidates.filter(uniform_hash < 1 / num_blocks)
        .orderBy("vec_id")
        .toArrow()
    ):
        return np.zeros((1, 1))
    points = _to_matrix(sample["vector"].combine_chunks()).astype(np.float64)
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    while (
        len(pivot_indices) < min(CELLS_PER_BLOCK * num_blocks, MAX_CELLS)
        and min_distances.max() > 0
    ):
        pivot_indices.append(min_distances.argmax())
        np.minimum(
            min_distances,
            np.linalg.norm(points - points[pivot_indices[-1]], axis=1),
            out=min_distances,
        )
    return points[pivot_indices]


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> _Cells:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
            centres = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
            cell = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
            distance = np.linalg.norm(points - centres[cell], axis=1)
            yield batch.append_column("cell", pa.array(cell, pa.int32())).append_column(
                "distance", pa.array(distance)
            )

    rows = materialize(
        vectors.mapInArrow(
            assign_batches, f"{vectors.schema.toDDL()}, cell int, distance double"
        )
    )
    release(vectors)
    cell_stats = np.zeros((len(pivots), 3))
    for cell, *stats in (
        rows.groupBy("cell")
        .agg(F.count("*"), F.sum("load"), F.max("distance"))
        .collect()
    ):
        cell_stats[cell] = stats
    return _Cells(rows, *cell_stats.T)


def _kth_score_lower_bounds(
    asking: _Cells, offering: _Cells, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each query cell's kth score by probing one block of its most promising candidate cell."""
    pivot_scores = np.where(offering.vectors > k, pivots @ pivots.T, -np.inf)
    probe_mask = (np.arange(len(pivots)) == pivot_scores.argmax(axis=1)[:, None]) & (
        asking.vectors > 0
    )[:, None]
    kth_matches = _search(
        asking, offering, probe_mask, k, first_block_only=True
    ).filter(F.col("row_no") == k)
    by_cell = kth_matches.join(
        asking.rows.selectExpr("vec_id AS query_id", "cell"), "query_id"
    ).groupBy("cell")
    lower_bounds = np.full(len(pivots), -np.inf)
    for cell, num_matched, min_score in by_cell.agg(
        F.count("*"), F.min("score")
    ).collect():
        lower_bounds[cell] = (
            min_score if num_matched == asking.vectors[cell] else -np.inf
        )
    return lower_bounds


def _search(
    asking: _Cells,
    offering: _Cells,
    wanted: np.ndarray,
    k: int,
    first_block_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` candidates in ``offering`` for each query in ``asking``, over the cell pairs in ``wanted``.

    Each candidate cell is searched as a grid: blocks of the queries routed to it are rows, its own blocks are columns.
    """

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return pa.table(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query_id", "vec_id", "score")
                }
            )
        query_ids = query_block["vec_id"].to_numpy()
        candidate_ids = candidate_block["vec_id"].to_numpy()
        vectors = _to_matrix(
            pa.concat_arrays(
                [*query_block["vector"].chunks, *candidate_block["vector"].chunks]
            )
        )
        scores, top_ids = DualTreeSearch(
            query_ids,
            vectors[: len(query_block)],
            candidate_ids,
            vectors[len(query_block) :],
            k,
        ).run()
        query, rank = np.nonzero(scores > NO_SCORE)
        return pa.table(
            {
                "query_id": query_ids[query],
                "vec_id": top_ids[query, rank],
                "score": scores[query, rank],
            }
        )

    def route_to_targets(
        cells: _Cells, sources: np.ndarray, targets: np.ndarray
    ) -> DataFrame:
        grid = {
            "rows": np.ceil(asking.load @ wanted)[targets],
            "columns": np.ceil(offering.load)[targets],
        }
        routes = pa.table(
            {
                "cell": sources,
                "target": targets,
                **{key: n.astype(np.int64) for key, n in grid.items()},
            }
        )
        return cells.rows.join(
            F.broadcast(cells.rows.sparkSession.createDataFrame(routes)), "cell"
        )

    wanted, tile_keys = wanted & (offering.vectors > 0), ["target", "row", "column"]
    target_cells = np.flatnonzero(wanted.any(axis=0))
    queries = route_to_targets(asking, *np.nonzero(wanted)).withColumn(
        "row", _hash_block_id("rows")
    )
    queries = queries.withColumn(
        "column",
        F.lit(0).cast("bigint") if first_block_only else _explode_block_ids("columns"),
    )
    candidates = route_to_targets(offering, target_cells, target_cells).withColumn(
        "column", _hash_block_id("columns")
    )
    candidates = candidates.filter(
        "column = 0" if first_block_only else "true"
    ).withColumn("row", _explode_block_ids("rows"))
    queries, candidates = (
        df.select(*tile_keys, "vec_id", "vector").groupBy(tile_keys)
        for df in (queries, candidates)
    )
    matches = queries.cogroup(candidates).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    return top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)


def _hash_block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_blocks_col)


def _explode_block_ids(num_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))


def _to_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), dtype=np.int64)
    matrix[lengths_to_segment_ids(lengths), ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
