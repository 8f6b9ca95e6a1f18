"""Cover trees over two blocks of vectors, and dual-tree maximum inner product search (Curtin and Ram 2014)."""

import math

import numpy as np

from reelcare.llm.arrays import lengths_to_offsets, ranges

# Covering radii are powers of BASE. Nodes with at most LEAF_POINTS points are not split further.
BASE = 1.3
LEAF_POINTS = 64
NO_SCORE = -(2**63) + 1
# Scores are clipped to these limits to fit in 64 bits.
SCORE_LIMITS = (NO_SCORE + 1, 2**63 - 1)
# Relative tolerance added to the floating-point bounds so that rounding error never prunes a valid result.
_ROUNDING_TOLERANCE = 1e-9


def compute_score_bounds(
    left: np.ndarray, left_radii: np.ndarray, right: np.ndarray, right_radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on point inner products for each pair of nodes, given their centres and covering radii."""
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    max_norm_products = np.outer(left_norms + left_radii, right_norms + right_radii)
    return (
        left @ right.T
        + max_norm_products * (1 + _ROUNDING_TOLERANCE)
        - np.outer(left_norms, right_norms)
    )


class CoverTree:
    """A cover tree stored in breadth-first order. A node's points lie within ``radius`` of its ``centre`` point.

    The first child inherits its parent's centre. Child centres are separated by more than the largest power
    of ``BASE`` below the parent's radius, and cover the parent's points within that distance.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        nodes = [(0, 0, len(vectors))]
        radii = []
        child_counts = []
        for centre, start, size in nodes:
            radius, children = self._divide(centre, start, size)
            nodes += children
            radii.append(radius)
            child_counts.append(len(children))
        centres, self.start, self.size = np.transpose(nodes)
        self.centre = self.vectors[centres]
        self.radius = np.array(radii)
        self.child_count = np.array(child_counts)
        self.first_child = 1 + lengths_to_offsets(child_counts)

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return ranges(self.first_child[nodes], self.child_count[nodes])

    def points(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return self.order[ranges(self.start[nodes], self.size[nodes])]

    def _divide(
        self, centre: int, start: int, size: int
    ) -> tuple[float, list[tuple[int, int, int]]]:
        """Split a node by farthest-first traversal until all points are covered; return its radius and children."""
        points = self.order[start : start + size]
        centred = self.vectors[points] - self.vectors[centre]
        sq_dists = np.einsum("ij,ij->i", centred, centred)
        radius = math.sqrt(sq_dists.max())
        if size <= LEAF_POINTS or radius == 0:
            return radius, []
        cover_radius = BASE ** math.floor(math.log(radius, BASE) - 1e-6)
        centres = [centre]
        assignments = np.zeros(size, dtype=np.int64)
        min_sq_dists = sq_dists.copy()
        while min_sq_dists[farthest := min_sq_dists.argmax()] > cover_radius**2:
            new_sq_dists = (
                sq_dists + sq_dists[farthest] - 2 * (centred @ centred[farthest])
            )
            assignments[new_sq_dists < min_sq_dists] = len(centres)
            np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
            centres.append(points[farthest])
        points[:], sizes = points[np.argsort(assignments, kind="stable")], np.bincount(
            assignments
        )
        return radius, list(zip(centres, start + lengths_to_offsets(sizes), sizes))


class DualTreeSearch:
    """Find the top ``k`` candidates for each query by integer inner product, breaking ties by lowest id.

    Candidates with the same id as the query are excluded. ``evaluated`` counts the point pairs scored.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        candidates: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self.ids = ids
        self.k = k
        self.evaluated = 0
        self.query_tree = CoverTree(queries)
        self.tree = CoverTree(candidates)
        score_bound = math.prod(
            np.linalg.norm(tree.centre[0]) + tree.radius[0]
            for tree in (self.query_tree, self.tree)
        )
        # Prefer float64: it is much faster, and exact as long as every sum fits in its 53-bit significand.
        dtype = (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )
        self.queries = queries.astype(dtype)
        self.candidates = candidates.astype(dtype)
        self.best_scores, self.best_ids = np.full((2, len(queries), k), NO_SCORE)
        self.floor = np.full(len(queries), NO_SCORE)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Return scores and ids indexed by (query, rank), padded with ``NO_SCORE`` if there are too few candidates."""
        query_tree, tree = self.query_tree, self.tree
        for leaf in np.flatnonzero(query_tree.child_count == 0):
            self._first_guess(leaf)
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = nodes[
                self._bounds(query_node, nodes)
                >= self.floor[query_tree.points([query_node])].min()
            ]
            if not len(nodes):
                continue
            is_internal = tree.child_count[nodes] > 0
            if query_tree.child_count[query_node]:
                should_expand = is_internal & (
                    tree.radius[nodes] >= query_tree.radius[query_node]
                )
                nodes = np.concatenate(
                    [nodes[~should_expand], tree.children(nodes[should_expand])]
                )
                stack += [(child, nodes) for child in query_tree.children([query_node])]
            else:
                self._rank(
                    query_tree.points([query_node]), tree.points(nodes[~is_internal])
                )
                stack.append((query_node, tree.children(nodes[is_internal])))
        return self.best_scores, self.best_ids

    def _bounds(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the score upper bound between the query node and each candidate node, using their covering radii."""
        left, right = self.query_tree, self.tree
        return compute_score_bounds(
            left.centre[[query_node]],
            left.radius[[query_node]],
            right.centre[nodes],
            right.radius[nodes],
        )[0]

    def _first_guess(self, leaf: int) -> None:
        """Initialize the pruning thresholds of a leaf's queries by descending greedily to a small candidate node."""
        node, tree = 0, self.tree
        while len(
            eligible := (children := tree.children([node]))[
                tree.size[children] > self.k
            ]
        ):
            node = eligible[
                np.argmax(tree.centre[eligible] @ self.query_tree.centre[leaf])
            ]
        if tree.size[node] > self.k:
            queries = self.query_tree.points([leaf])
            scores = self._scores(queries, tree.points([node])[: LEAF_POINTS + self.k])
            self.floor[queries] = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def _scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        self.evaluated += len(queries) * len(points)
        scores = self.queries[queries] @ self.candidates[points].T
        scores = (
            scores.clip(*SCORE_LIMITS) if scores.dtype == object else scores
        ).astype(np.int64)
        return np.where(
            self.query_ids[queries, None] == self.ids[points], NO_SCORE, scores
        )

    def _rank(self, queries: np.ndarray, points: np.ndarray) -> None:
        scores = self._scores(queries, points)
        meets_threshold = (scores >= self.floor[queries, None]).any(axis=0)
        scores = np.hstack([self.best_scores[queries], scores[:, meets_threshold]])
        ids = np.hstack(
            [
                self.best_ids[queries],
                np.tile(self.ids[points[meets_threshold]], (len(queries), 1)),
            ]
        )
        top_k = np.lexsort((ids, -scores))[:, : self.k]
        self.best_scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.best_ids[queries] = np.take_along_axis(ids, top_k, axis=1)
        self.floor[queries] = np.maximum(
            self.floor[queries], self.best_scores[queries, -1]
        )
