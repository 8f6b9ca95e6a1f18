"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration relabels every node with the id of a neighbour, then merges nodes with the same label.
Choosing the neighbour by hash shrinks any graph by a constant factor on average, so even a long
chain converges in a logarithmic number of iterations, each with fewer edges than the last.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.joins import join_derived
from reelcare.plans.scratch import materialize, release

# At or below this edge count (160 kB), finishing in a single task is faster than further iterations.
FEW_EDGES = 10_000


def find_connected_groups(
    nodes: DataFrame, memberships: DataFrame, shared: Sequence[str]
) -> DataFrame:
    """Group node ids into connected components, linking nodes with equal values in the ``shared`` columns.

    Returns ``id``, ``group_id`` (the group's minimum id) and ``group_size``. Nodes that share a value are
    linked only to the minimum id among them, so there are never more edges than memberships.
    """
    anchors_df = memberships.groupBy(*shared).agg(F.min("id").alias("anchor"))
    edges_df = join_derived(memberships, anchors_df, shared).selectExpr(
        "anchor AS a", "id AS b"
    )
    labels_df = materialize(component_labels(edges_df))
    group_stats_df = labels_df.groupBy("label").agg(
        F.min("id").alias("lowest"), F.count("*").alias("size")
    )
    grouped_df = nodes.select("id").join(
        join_derived(labels_df, group_stats_df, ["label"]), "id", "left"
    )
    return grouped_df.selectExpr(
        "id", "coalesce(lowest, id) AS group_id", "coalesce(size, 1) AS group_size"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``label`` (the component's representative node) for nodes linked by edges (``a``, ``b``)."""
    edges = materialize(edges.filter("a <> b"))
    label_mappings = []
    while edges.count() > FEW_EDGES:
        mapping_df = materialize(_min_hash_neighbours(edges, seed=len(label_mappings)))
        label_mappings.append(mapping_df)
        contracted_df = (
            edges.join(mapping_df.toDF("a", "x"), "a")
            .join(mapping_df.toDF("b", "y"), "b")
            .filter("x <> y")
        )
        previous_edges = edges
        edges = materialize(
            contracted_df.selectExpr(
                "least(x, y) AS a", "greatest(x, y) AS b"
            ).distinct()
        )
        release(previous_edges)

    labels_df = edges.groupBy().applyInArrow(
        _local_union_find, "id bigint, label bigint"
    )
    for mapping_df in reversed(label_mappings):
        resolved_df = join_derived(
            mapping_df, labels_df.toDF("label", "final"), ["label"], "left"
        )
        labels_df = resolved_df.select(
            "id", F.coalesce("final", "label").alias("label")
        )
    return labels_df


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the id that has the lowest hash among the node and its neighbours."""
    min_hash_endpoint = F.expr(f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("id"), min_hash_endpoint.alias("label")
    )
    return candidates_df.groupBy("id").agg(
        F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
    )


def _local_union_find(edges: pa.Table) -> pa.Table:
    """Label components with an in-memory union-find.

    Links each root to its lowest adjacent root and compresses paths until no edge connects two trees.
    """
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.table({"id": nodes, "label": nodes[parent]})


# Pickle the union-find function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
