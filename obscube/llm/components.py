"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, min_by, size

from obscube.cluster import materialized
from obscube.llm.arrays import splitmix64
from obscube.operators.joins import lookup_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for every node in the edge list ``a, b``. Each component uses one of its nodes as root.

    Each task merges a bounded number of edges into local components. A node that appears in several tasks
    connects its local roots, and those edges form the next, smaller graph. Edges are partitioned evenly
    rather than by node, so even a node with a third of all edges causes no skew. Roots are chosen in
    hash order, so a path contracts in a number of passes that is logarithmic in its length.
    """
    edges = materialized(edges.select("a", "b").where("a != b"))
    num_edges = edges.count()
    if num_edges == 0:
        return edges.toDF("node", "root")
    partitioned = edges.repartition(math.ceil(num_edges / links_per_task))
    by_node = partitioned.mapInArrow(
        _find_local_roots, "node long, root long, rank long"
    ).groupBy("node")
    node_roots = materialized(
        by_node.agg(
            min_by("root", "rank").alias("root"), collect_set("root").alias("roots")
        )
    )
    root_edges = node_roots.where(size("roots") > 1).select(
        col("root").alias("a"), explode("roots").alias("b")
    )
    if root_edges.isEmpty():
        return node_roots.select("node", "root")
    next_roots = connected_components(root_edges.distinct(), links_per_task).toDF(
        "root", "next"
    )
    joined = lookup_join(
        node_roots.select("node", "root"), next_roots, ["root"], spread_by="node"
    )
    return materialized(joined.select("node", coalesce("next", "root").alias("root")))


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, using vectorized hooking and path halving."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    hashes = splitmix64(endpoints.view(np.uint64)).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes, (left, right) = endpoints[first_indices], node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent], "rank": ranks[parent]})
