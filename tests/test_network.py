"""Compare the route network reports with pure-Python reference implementations."""

import heapq
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from farelane.operators import graphs
from farelane.plans import network
from tests.compare import collect_sorted_rows
from tests.made_up import make_trip, create_trips_df

OFF_GRID_TRIPS = [
    make_trip(start=(0, 1)),
    make_trip(dropoff_latitude=None),
    make_trip(pickup_longitude=math.nan),
]


def generate_random_edges(seed: int) -> list[tuple]:
    """Generate (src, dst, weight) edges. Some cells are sinks, and one has no incoming edges."""
    rng = random.Random(seed)
    cells = [(x, y) for x in range(1, 5) for y in range(1, 5)]
    return [
        (rng.choice(cells[:12]), rng.choice(cells[1:]), rng.randrange(1, 9))
        for _ in range(70)
    ]


def index_by_cell(df) -> dict:
    return {row[:2]: row[2:] for row in collect_sorted_rows(df)}


def test_flow_rank_matches_pagerank(spark):
    edges = generate_random_edges(0)
    cells = {cell for edge in edges for cell in edge[:2]}
    out_degree = Counter(src for src, _, _ in edges)
    scores = dict.fromkeys(cells, 1 / len(cells))
    for _ in range(20):
        dangling_share = sum(
            scores[cell] for cell in cells if not out_degree[cell]
        ) / len(cells)
        scores = {
            cell: 0.15 / len(cells)
            + 0.85
            * (
                dangling_share
                + sum(
                    scores[src] / out_degree[src]
                    for src, dst, _ in edges
                    if dst == cell
                )
            )
            for cell in cells
        }
    trips = [
        make_trip(start=src, end=dst, medallion=None) for src, dst, _ in edges
    ] + OFF_GRID_TRIPS
    result = index_by_cell(network.cell_flow_rank(create_trips_df(spark, trips)))
    assert {cell: score for cell, (score,) in result.items()} == pytest.approx(
        scores, rel=1e-12
    )


def test_earning_outlook_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 0)
    edges = generate_random_edges(1)
    out_edges = {
        cell: [edge for edge in edges if edge[0] == cell]
        for src, dst, _ in edges
        for cell in (src, dst)
    }
    outlooks = [dict.fromkeys(out_edges, 0.0)]
    for _ in range(10):
        earnings = {
            cell: [weight - 3 + outlooks[-1][dst] for _, dst, weight in out_edges[cell]]
            for cell in out_edges
        }
        outlooks.append(
            {cell: statistics.fmean(earnings[cell] or [0]) for cell in out_edges}
        )
    trips = [
        make_trip(start=src, end=dst, fare_amount=weight - 5.0)
        for src, dst, weight in edges
    ]
    trips += [*OFF_GRID_TRIPS, make_trip(tip_amount=math.inf)]
    assert index_by_cell(
        network.cell_earning_outlook(create_trips_df(spark, trips))
    ) == {
        cell: pytest.approx(
            (len(out_edges[cell]), outlooks[1][cell], outlooks[10][cell])
        )
        for cell in out_edges
    }


def test_fastest_times_prefer_fewer_hops_and_follow_long_paths(spark):
    hub = (1, 2)
    edges = (
        generate_random_edges(2)
        + [(hub, hub, 1)] * 20
        + [(hub, (20, 1), 1), (hub, (32, 1), 500)]
    )
    edges += [((x, 1), (x + 1, 1), 1.9) for x in range(20, 32)] + [
        ((20, 1), (22, 1), 2)
    ]
    durations_by_edge = defaultdict(list)
    for src, dst, seconds in edges:
        durations_by_edge[src, dst].append(seconds)
    expected, queue = {}, [(0, 0, hub)]
    while queue:
        seconds, n_hops, cell = heapq.heappop(queue)
        if cell not in expected:
            expected[cell] = seconds, n_hops
            for (src, dst), durations in durations_by_edge.items():
                if src == cell:
                    edge_seconds = math.floor(statistics.median_low(durations))
                    heapq.heappush(queue, (seconds + edge_seconds, n_hops + 1, dst))
    trips = [
        make_trip(start=src, end=dst, trip_time_in_secs=float(weight))
        for src, dst, weight in edges
    ] + OFF_GRID_TRIPS
    trips.append(make_trip(start=hub, end=(99, 99), trip_time_in_secs=0.5))
    assert (
        index_by_cell(network.fastest_times_from_hub(create_trips_df(spark, trips)))
        == expected
    )
    assert expected[32, 1] == (13, 12)


def test_hotspot_regions_connect_along_winding_and_diagonal_paths(spark):
    winding_region = [(x, y) for y in (2, 4, 6) for x in range(1, 13)] + [
        (13, 3),
        (1, 5),
        (2, 1),
    ]
    regions = [winding_region, [(20, 21), (21, 20)], [(30, 600)], [(31, 1)]]
    low_demand_cells = [(x, 100) for x in range(1, 250)]
    pickups = [cell for region in regions for cell in region] * 3 + low_demand_cells
    trips = [
        make_trip(start=(x / 2 + 0.5, y / 2 + 0.5)) for x, y in pickups
    ] + OFF_GRID_TRIPS
    assert index_by_cell(
        network.pickup_hotspot_regions(create_trips_df(spark, trips))
    ) == {
        cell: (3, *min(region), len(region), 3 * len(region))
        for region in regions
        for cell in region
    }
