"""Connected components and breadth-first search on ``(source, target)`` edge tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.bloom import bloom_prefilter
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import will_be_broadcast

# A contracted graph with at most this many edges is processed in a single task.
FEW_LINKS = 100_000
LEVELS_BETWEEN_MERGES = 6


def connected_components(
    edges: DataFrame, _level: int = 0, _is_small: bool = False
) -> DataFrame:
    """Return ``(node, component)`` for an undirected graph, using an arbitrary member as the component ID.

    Each task finds the local components (*clusters*) of its partition. Nodes shared by several
    partitions link their clusters, forming a contracted graph that is solved recursively. Each task
    holds complete adjacency lists and labels clusters by hash order, so even a long chain shrinks by
    a constant factor per level.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    clusters = materialize(
        (
            symmetric_edges.repartition(1)
            if _is_small
            else symmetric_edges.hint("rebalance", "source")
        )
        .mapInPandas(_cluster_partition(seed=_level), "node string, cluster string")
        .groupBy("node")
        .agg(
            F.expr("sort_array(collect_set(cluster)) AS clusters")
        )  # At most one cluster per task for each node.
    )
    labels = clusters.selectExpr("node", "clusters[0] AS component")
    cluster_edges = clusters.selectExpr(
        "clusters[0] AS source", "explode(clusters) AS target"
    ).where("source <> target")
    if not (n_edges := cluster_edges.count()):
        return labels
    label_mapping = connected_components(
        cluster_edges.distinct(), _level + 1, n_edges <= FEW_LINKS
    ).toDF("component", "merged")
    relabelled = salted_join(labels, label_mapping, ["component"], ["node"])
    return materialize(
        relabelled.selectExpr("node", "coalesce(merged, component) AS component")
    )


def compute_bfs_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, depth)`` for all nodes reachable via directed edges from a ``node`` in ``start_nodes``.

    The materialized ``edges`` are partitioned and sorted by source once, so each BFS iteration shuffles
    only the current level. Completed levels are compacted periodically to limit the number of unioned tables.
    """
    edges_by_source = (
        edges.repartition("source").sortWithinPartitions("source").persist()
    )
    current_level = materialize(start_nodes.distinct())
    visited = current_level.withColumn("depth", F.lit(0))
    try:
        for depth in count(1):
            if current_level.isEmpty():
                return visited
            neighbours = edges_by_source.join(
                current_level.toDF("source"), "source", "left_semi"
            ).selectExpr("target AS node")
            neighbours, excluded_nodes = neighbours.distinct(), visited
            if not will_be_broadcast(visited):
                # All visited nodes are scanned, but the Bloom filter limits the shuffle to possible neighbours.
                neighbours = materialize(neighbours)
                excluded_nodes = bloom_prefilter(visited, neighbours)
            current_level = materialize(
                neighbours.join(excluded_nodes, "node", "left_anti")
            )
            visited = visited.union(current_level.withColumn("depth", F.lit(depth)))
            if depth % LEVELS_BETWEEN_MERGES == 0:
                visited = materialize(visited.hint("rebalance"))
    finally:
        edges_by_source.unpersist()


def _cluster_partition(seed: int):
    """Build a ``mapInPandas`` function that labels each node with the lowest-hash node in its local component."""

    def assign_clusters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (edge_arrays := [batch.to_numpy() for batch in batches]):
            return
        endpoints, nodes = pd.factorize(np.concatenate(edge_arrays).ravel())
        hash_order = np.argsort(
            pd.util.hash_array(nodes, hash_key=f"{seed:016d}", categorize=False)
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pd.DataFrame({"node": nodes, "cluster": nodes[parent]})

    return assign_clusters
