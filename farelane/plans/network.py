"""Graph analytics with grid cells as nodes and routes as edges.

Trips are aggregated to routes first, so the cost of an iteration is independent of the trip count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.grid import (
    CELL_COLUMNS,
    END_CELL_COLUMNS,
    FINE_GRID,
    START_CELL_COLUMNS,
    map_trips_to_grid,
)
from farelane.functions.money import is_valid_amount, revenue_cents
from farelane.functions.numbers import all_finite
from farelane.operators.graphs import connected_components, propagate, shortest_paths
from farelane.operators.quantiles import compute_median_bounds
from farelane.operators.ranking import descending_key
from farelane.schema import DURATION
from farelane.scratch import materialize, materialize_and_measure

# Node IDs preserve the cell sort order: by x, then y.
_NODE_ID_STRIDE = 1 << 15
_DANGLING_SINK_NODE = -1


def _cell_to_node_id(cell_columns: tuple[str, str]) -> Column:
    return F.col(cell_columns[0]) * _NODE_ID_STRIDE + F.col(cell_columns[1])


def _node_id_to_cell(node: str, aliases: tuple[str, str] = CELL_COLUMNS) -> list[str]:
    return [
        f"CAST({node} DIV {_NODE_ID_STRIDE} AS INT) AS {aliases[0]}",
        f"{node} % {_NODE_ID_STRIDE} AS {aliases[1]}",
    ]


def _to_edges(trips: DataFrame) -> DataFrame:
    return map_trips_to_grid(trips).withColumns(
        {
            "source": _cell_to_node_id(START_CELL_COLUMNS),
            "target": _cell_to_node_id(END_CELL_COLUMNS),
        }
    )


def _build_flow_graph(trips: DataFrame, revenue: Column) -> tuple[DataFrame, DataFrame]:
    """Return cells with `n_pickups` and `earned`, and routes with their `share` of source pickups."""
    routes = (
        _to_edges(trips)
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"), F.sum(revenue).alias("earned"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source")))
    )
    routes = materialize(routes)
    cells = (
        routes.selectExpr(
            "stack(2, source, n, earned, target, 0L, NULL) AS (node, n, earned)"
        )
        .groupBy("node")
        .agg(F.sum("n").alias("n_pickups"), F.sum("earned").alias("earned"))
    )
    return cells, routes


def cell_flow_rank(
    trips: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each cell's PageRank, with routes weighted by trip count.

    A dangling node (a cell with no pickups) distributes its score evenly over all cells. One
    virtual node holds the sum of the dangling scores and redistributes it, which takes one edge
    per cell instead of one per pair.
    """
    cells, routes = _build_flow_graph(trips, F.lit(0))
    cells, metrics = materialize_and_measure(cells, size=F.count("*"))
    uniform_share = 1 / max(metrics["size"], 1)
    receiver_ids = F.expr(
        f"explode(IF(n_pickups = 0, array(node, {_DANGLING_SINK_NODE}), array(node)))"
    )
    receivers = cells.select(
        F.col("node").alias("target"), receiver_ids.alias("receiver")
    )
    edges = (
        routes.select("source", "target", "share")
        .union(cells.select(F.lit(_DANGLING_SINK_NODE), "node", F.lit(uniform_share)))
        .join(receivers, "target")
        .groupBy("source", F.col("receiver").alias("target"))
        .agg((damping * F.sum("share")).alias("weight"))
    )
    initial_score = uniform_share * F.count("*")
    nodes = receivers.groupBy(F.col("receiver").alias("node")).agg(
        initial_score.alias("value"), ((1 - damping) * initial_score).alias("base")
    )
    scores = propagate(nodes, edges, iterations).filter(
        F.col("node") != _DANGLING_SINK_NODE
    )
    return scores.selectExpr(*_node_id_to_cell("node"), "value AS score")


def cell_earning_outlook(trips: DataFrame, n_fares: int = 10) -> DataFrame:
    """Compute the expected revenue of the next fare and the next `n_fares`, per starting cell."""
    cells, routes = _build_flow_graph(
        trips.filter(is_valid_amount("fare_amount", "tip_amount")), revenue_cents()
    )
    mean_revenue = F.expr("IF(n_pickups = 0, 0D, earned / (100D * n_pickups))")
    cells = materialize(cells.withColumn("base", mean_revenue))
    reversed_edges = routes.selectExpr(
        "target AS source", "source AS target", "share AS weight"
    )
    expected_revenue = propagate(
        cells.selectExpr("node", "base", "base AS value"), reversed_edges, n_fares - 1
    )
    return cells.join(expected_revenue, "node").selectExpr(
        *_node_id_to_cell("node"),
        "n_pickups",
        "base AS next_takings",
        "value AS outlook",
    )


def fastest_times_from_hub(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the busiest pickup cell, weighting routes by median duration."""
    trip_edges = _to_edges(trips.filter(all_finite(DURATION) & (F.col(DURATION) >= 1)))
    routes = materialize(
        compute_median_bounds(trip_edges, ["source", "target"], DURATION)
    )
    hub = (
        routes.groupBy(F.col("source").alias("node"))
        .agg(F.sum("n").alias("n"))
        .orderBy(descending_key("n"), "node")
        .limit(1)
    )
    weighted_edges = routes.filter("source != target").selectExpr(
        "source", "target", "floor(lower) AS cost"
    )
    paths = shortest_paths(hub.select("node"), weighted_edges)
    return paths.selectExpr(
        *_node_id_to_cell("node"), "cost AS travel_secs", "hops AS n_legs"
    )


def pickup_hotspot_regions(trips: DataFrame, multiplier: int = 2) -> DataFrame:
    """Group adjacent 250 m cells with at least `multiplier` times the mean pickups into regions."""
    cells, totals = materialize_and_measure(
        map_trips_to_grid(trips, FINE_GRID)
        .groupBy(_cell_to_node_id(START_CELL_COLUMNS).alias("node"))
        .agg(F.count("*").alias("n_pickups")),
        cells=F.count("*"),
        pickups=F.zeroifnull(F.sum("n_pickups")),
    )
    hotspots = cells.filter(
        F.col("n_pickups") * totals["cells"] >= multiplier * totals["pickups"]
    )
    south_and_east_neighbors = (
        F.col("node") + offset
        for offset in (1, _NODE_ID_STRIDE - 1, _NODE_ID_STRIDE, _NODE_ID_STRIDE + 1)
    )
    adjacency_edges = hotspots.select(
        F.col("node").alias("source"),
        F.explode(F.array(*south_and_east_neighbors)).alias("target"),
    ).join(hotspots.select(F.col("node").alias("target")), "target")
    # The window partitions are bounded: a region has at most one row per grid cell.
    return (
        hotspots.join(connected_components(adjacency_edges), "node", "left")
        .withColumn("region", F.coalesce("component", "node"))
        .selectExpr(
            *_node_id_to_cell("node"),
            "n_pickups",
            *_node_id_to_cell("region", ("region_x", "region_y")),
            "count(*) OVER (PARTITION BY region) AS region_cells",
            "sum(n_pickups) OVER (PARTITION BY region) AS region_pickups",
        )
    )
