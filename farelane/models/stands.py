"""Taxi stand placement using k-means clustering of pickup locations.

Distances are in cells of the 500 m grid. Spark ML fits the initial centroids on a weighted lattice
whose size is bounded by the grid. One or two iterations over the distinct locations, weighted by
pickup count, then refine the centroids and compute cluster statistics, so the trips are read once.
"""

from __future__ import annotations

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.grid import COARSE_GRID, map_trips_to_grid
from farelane.operators.ranking import RANK, global_top_k
from farelane.scratch import materialize, materialize_and_measure

Point = tuple[float, float]

_LATTICE_PER_CELL = 2
_REFINEMENT_FACTOR = 16
_LATTICE_POINTS_PER_STAND = 10


def taxi_stand_clusters(
    trips: DataFrame, k: int = 20, tolerance: float = 0.005
) -> DataFrame:
    """Cluster pickups into `k` stands, or one per distinct pickup location if there are fewer.

    Converges when moving every centroid to the mean of its pickups would reduce the total squared
    distance by a fraction of at most `tolerance`.
    """
    x, y = COARSE_GRID.positions()[:2]
    pickups = materialize(
        map_trips_to_grid(trips).groupBy(x.alias("x"), y.alias("y")).count()
    )
    centroids = _init_centroids(pickups, k)
    while True:
        cluster_stats = materialize(
            _compute_cluster_stats(pickups, sorted(set(centroids)))
        )
        clusters = cluster_stats.collect()
        cost_reduction = sum(
            (row.dx**2 + row.dy**2) * row.n_pickups for row in clusters
        )
        cost = sum(row.squared_distance for row in clusters)
        if cost == 0 or (len(clusters) == k and cost_reduction <= tolerance * cost):
            break
        # Reinitialize empty clusters at the pickups farthest from their centroids.
        farthest_pickups = sorted((row.farthest for row in clusters), reverse=True)[
            : k - len(clusters)
        ]
        centroids = [(row.centre_x + row.dx, row.centre_y + row.dy) for row in clusters]
        centroids += [
            (pickup.x, pickup.y) for pickup in farthest_pickups if pickup.distance > 0
        ]
    ranked = global_top_k(
        cluster_stats.drop("dx", "dy", "farthest"), ["centre_x", "centre_y"], k
    )
    return ranked.withColumnRenamed(RANK, "stand_id")


def _init_centroids(pickups: DataFrame, k: int) -> list[Point]:
    """Compute initial centroids by clustering pickups binned on a lattice.

    The lattice is refined until it has enough points or each bin holds a single pickup location.
    """
    agg_exprs = (
        F.expr("IF(min(x) = max(x), min(x), sum(x * count) / sum(count)) AS x"),
        F.expr("IF(min(y) = max(y), min(y), sum(y * count) / sum(count)) AS y"),
        F.expr("sum(count) AS count"),
        F.expr("min(x) < max(x) OR min(y) < max(y) AS is_mixed"),
    )
    for step in itertools.count():
        bin_cols = (
            F.floor(F.col(axis) * (_LATTICE_PER_CELL * _REFINEMENT_FACTOR**step))
            for axis in "xy"
        )
        points, metrics = materialize_and_measure(
            pickups.groupBy(*bin_cols).agg(*agg_exprs),
            n=F.count("*"),
            mixed=F.count_if("is_mixed"),
        )
        if metrics["n"] >= _LATTICE_POINTS_PER_STAND * k or not metrics["mixed"]:
            break
    if metrics["n"] <= k:
        return [(point.x, point.y) for point in points.collect()] or [(0.0, 0.0)]
    vectors = points.select(
        array_to_vector(F.array("x", "y")).alias("features"), "count"
    )
    model = KMeans(k=k, weightCol="count", maxIter=20, tol=0.02, seed=0).fit(vectors)
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _compute_cluster_stats(pickups: DataFrame, centroids: list[Point]) -> DataFrame:
    """Assign pickups to their nearest centroid and aggregate each non-empty cluster.

    Returns the pickup count, total squared distance, mean offset and farthest pickup.
    """
    centroids_sql = ", ".join(
        f"struct({x!r}D AS centre_x, {y!r}D AS centre_y)" for x, y in centroids
    )
    distances_sql = ", ".join(
        f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in centroids
    )
    nearest_sql = "CAST(array_position(distances, array_min(distances)) AS INT)"
    return (
        pickups.withColumn("distances", F.expr(f"array({distances_sql})"))
        .selectExpr(
            "*",
            "array_min(distances) distance",
            f"array({centroids_sql})[{nearest_sql} - 1] at",
        )
        .groupBy("at.centre_x", "at.centre_y")
        .agg(
            F.expr("sum(count) AS n_pickups"),
            F.expr("sum(distance * count) AS squared_distance"),
            F.expr("sum((x - at.centre_x) * count) / sum(count) AS dx"),
            F.expr("sum((y - at.centre_y) * count) / sum(count) AS dy"),
            F.expr("max(struct(distance, x, y)) AS farthest"),
        )
    )
