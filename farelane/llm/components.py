"""Distributed union-find.

Each task runs union-find on a bounded partition of the edges. When tasks assign different roots to
the same node, those roots are connected in a smaller graph. The algorithm recurses on that graph
until the remaining edges fit in one partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.batches import Batches
from farelane.scratch import materialize, materialize_and_measure

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node in each one's component."""
    nodes, dense_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(dense_ids, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]


def build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one per node while preserving the connected components."""
    nodes, roots = union_find(left, right)
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node reachable from it.

    Edges are undirected (`node`, `root`) pairs. They are range-partitioned on both endpoints, so a
    node's edges share a partition unless there are too many for one task.
    """
    edges, metrics = materialize_and_measure(
        edges.filter("node != root"), size=F.count("*")
    )
    num_partitions = math.ceil(2 * metrics["size"] / links_per_task)
    if num_partitions <= 1:
        local_roots = edges.coalesce(1).mapInArrow(_union_find_partition, EDGE_SCHEMA)
        return materialize(local_roots.withColumnRenamed("root", "component"))
    symmetric_edges = edges.select("node", "root").union(edges.select("root", "node"))
    local_roots = symmetric_edges.repartitionByRange(
        num_partitions, "node", "root"
    ).mapInArrow(_union_find_partition, EDGE_SCHEMA)
    # A node has at most one row per task.
    local_roots = materialize(
        local_roots.withColumn("least", F.min("root").over(Window.partitionBy("node")))
    )

    root_edges = local_roots.selectExpr("root AS node", "least AS root").distinct()
    root_components = find_connected_components(
        root_edges, links_per_task
    ).withColumnRenamed("node", "least")
    labelled = (
        local_roots.select("node", "least")
        .distinct()
        .join(root_components, "least", "left")
    )
    return materialize(
        labelled.select("node", F.coalesce("component", "least").alias("component"))
    )


def _union_find_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.concat_batches(partition_batches)
        nodes, roots = union_find(edges["node"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch({"node": nodes, "root": roots})
