"""Iterative graph algorithms over an edge table with `source` and `target` node ids.

Node values are broadcast to avoid shuffling the edges when the measured node count is small
enough, and shuffled otherwise. A checkpoint truncates the lineage every few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.scratch import materialize, materialize_and_measure

MAX_BROADCAST_NODES = 1_000_000
_PASSES_PER_CHECKPOINT = 5


def _join_source_values(edges: DataFrame, values: DataFrame, n_nodes: int) -> DataFrame:
    """Join each edge to the values of its source node."""
    values = values.withColumnRenamed("node", "source")
    return edges.join(
        F.broadcast(values) if n_nodes <= MAX_BROADCAST_NODES else values, "source"
    )


def propagate(nodes: DataFrame, edges: DataFrame, n_iterations: int) -> DataFrame:
    """Return the `value` of each node after `n_iterations` steps of a linear recurrence.

    Nodes have a `node` id, an initial `value` and a `base`. Each step sets a node's value to its
    base plus the sum, over its incoming edges, of the edge `weight` times the source's value.
    """
    nodes, metrics = materialize_and_measure(nodes, size=F.count("*"))
    edges = materialize(edges)
    base_values = nodes.select("node", F.col("base").alias("value"))
    values = nodes.select("node", "value")
    for iteration in range(n_iterations):
        if iteration and iteration % _PASSES_PER_CHECKPOINT == 0:
            values = materialize(values)
        messages = _join_source_values(edges, values, metrics["size"]).selectExpr(
            "target", "weight * value"
        )
        values = (
            base_values.union(messages)
            .groupBy("node")
            .agg(F.expr("sum(value) AS value"))
        )
    return values


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum `cost`, and fewest `hops` at that cost, to each node reachable from `origins`.

    Origins have a `node` id, and edge costs must be non-negative integers. Uses Bellman-Ford, which
    has converged once every best path has fewer hops than the number of completed iterations.
    """
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    nodes, metrics = materialize_and_measure(
        endpoints.union(origins).distinct(), size=F.count("*")
    )
    n_nodes = metrics["size"]
    # Encode cost and hops as one number so that a single min compares both. A zero-weight
    # self-loop on each node preserves its best known distance between iterations.
    scale = n_nodes + 1
    weight_expr = f"CAST(cost AS DECIMAL(20, 0)) * {scale} + 1 AS weight"
    edges = materialize(
        edges.selectExpr("source", "target", weight_expr).union(
            nodes.selectExpr("node", "node", "0")
        )
    )
    distances = origins.selectExpr("node", "0 AS length")
    n_iterations = 0
    max_hops = 0
    while max_hops == n_iterations:
        for _ in range(_PASSES_PER_CHECKPOINT):
            distances = (
                _join_source_values(edges, distances, n_nodes)
                .groupBy(F.col("target").alias("node"))
                .agg(F.expr("min(length + weight) AS length"))
            )
        distances, metrics = materialize_and_measure(
            distances, hops=F.max(F.col("length") % scale)
        )
        n_iterations = n_iterations + _PASSES_PER_CHECKPOINT
        max_hops = metrics["hops"]
    return distances.selectExpr(
        "node", f"length DIV {scale} AS cost", f"CAST(length % {scale} AS INT) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node id in its `component`, omitting that smallest node.

    Edges are undirected. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every component is a star, which takes few iterations even for very long paths.
    """
    links = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS other"
    )
    fingerprint = None
    while True:
        symmetric_links = links.union(links.select("other", "node"))
        links = (
            _with_smallest_neighbour(symmetric_links)
            .filter("other > node")
            .selectExpr("other AS node", "least(smallest, node) AS other")
        )
        links = _with_smallest_neighbour(links).selectExpr(
            "IF(other = smallest, node, other) AS node", "smallest AS other"
        )
        previous_fingerprint = fingerprint
        links, fingerprint = materialize_and_measure(
            links.distinct(),
            size=F.count("*"),
            digest=F.bit_xor(F.xxhash64("node", "other")),
        )
        if fingerprint == previous_fingerprint:
            return links.withColumnRenamed("other", "component")


def _with_smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.join(
        links.groupBy("node").agg(F.min("other").alias("smallest")), "node"
    )
