"""Tests for derived reports against hand-computed results, independent of their SQL statements."""

import math

import pytest

from farelane import schema
from farelane.plans import congestion, idle, loads, profit, routes, supply, tips
from farelane.sources.archive import write_archive
from farelane.streaming.congestion import CongestedCells
from farelane.streaming.idle import IdleMeanAlerts
from farelane.streaming.profit import AreaProfitability
from tests.compare import collect_sorted_rows
from tests.feeding import process_batches
from tests.made_up import at, create_lines_df, make_trip, create_trips_df

pytestmark = pytest.mark.usefixtures("few_partitions")


def make_trip_from_fixed_cell(
    pickup: str, dropoff: str, duration_secs: float, tip: float, end=(5, 5), **fields
) -> dict:
    """Build a trip with a fare of 8 that starts in 500 m cell (5, 5), or 250 m cell (9, 9)."""
    return make_trip(
        dropoff,
        pickup,
        (5, 5),
        end,
        trip_time_in_secs=duration_secs,
        tip_amount=tip,
        **fields,
    )


# Taxi A is idle for 20, 5 and 70 minutes. Taxi B's trip arrives 110 minutes late.
MORNING_TRIPS = [
    make_trip_from_fixed_cell("10:00", "10:10", 100.0, 2.0),
    make_trip_from_fixed_cell("10:30", "10:40", 200.0, 4.0, end=(6, 5)),
    make_trip_from_fixed_cell("10:45", "10:50", 300.0, 0.0),
    make_trip_from_fixed_cell("12:00", "12:10", 400.0, 1.0),
    make_trip_from_fixed_cell("10:12", "10:20", 900.0, 9.0, medallion="B"),
]


@pytest.fixture
def morning(spark):
    return create_trips_df(spark, MORNING_TRIPS)


def test_route_changes(morning):
    changes_df = routes.top_route_changes(morning)
    assert collect_sorted_rows(
        changes_df, "window_start", "ending_cell_x", "old_rank", "new_rank", "change"
    ) == [
        (at("10:00"), 5, None, 1, "entered"),
        (at("10:30"), 6, None, 2, "entered"),
        (at("11:00"), 5, 1, None, "left"),
        (at("11:00"), 6, 2, None, "left"),
        (at("12:00"), 5, None, 1, "entered"),
    ]


def test_profitable_cells(morning):
    assert collect_sorted_rows(profit.top_profitable_areas(morning)) == [
        (at("10:30"), 1, 9, 9, 10, 1, 10),
        (at("12:00"), 1, 9, 9, 9, 1, 9),
    ]
    expected_by_time = {"10:15": 10, "10:30": 17, "10:45": 12, "11:00": 8, "12:15": 9}
    best_cells = collect_sorted_rows(
        supply.best_cells_to_wait(morning), "snapshot_at", "profitability"
    )
    assert best_cells == [
        (at(time), profitability) for time, profitability in expected_by_time.items()
    ]


def test_idle_episodes_shifts_and_consecutive_gaps(morning):
    assert collect_sorted_rows(idle.idle_alert_episodes(morning)) == [
        (at("09:41"), at("09:50"), 10, 1_200_000)
    ]
    assert collect_sorted_rows(idle.taxi_shifts(morning)) == [
        (1, "A", at("10:00"), at("10:50"), 3, 1_500_000, 30),
        (4, "A", at("12:00"), at("12:10"), 1, 0, 9),
        (5, "B", at("10:12"), at("10:20"), 1, 0, 17),
    ]
    alerts_df = idle.idle_sum_alerts(morning, consecutive_only=True)
    assert (
        collect_sorted_rows(alerts_df, "idle_ms")
        == [(1_200_000,)] * 10 + [(1_500_000,)] * 50
    )


def test_empty_taxi_snapshots_and_moves(morning):
    snapshot_times = "10:15", "10:30", "10:45", "11:00", "11:15", "12:15", "12:30"
    assert collect_sorted_rows(supply.empty_taxi_snapshots(morning)) == [
        (at(t), 9, 9, 1) for t in snapshot_times
    ]
    assert collect_sorted_rows(supply.empty_moves(morning)) == [
        (5, 5, 5, 5, 1, 1_200_000, 1),
        (6, 5, 5, 5, 1, 300_000, 1),
    ]


def test_flows_and_nearby_pickups(morning):
    assert collect_sorted_rows(supply.cell_flow_balance(morning)) == [
        (at("10:00"), 5, 5, 2, 2, 0),
        (at("10:30"), 5, 5, 2, 1, -1),
        (at("10:30"), 6, 5, 0, 1, 1),
        (at("12:00"), 5, 5, 1, 1, -1),
    ]
    nearby_df = supply.pickups_near_dropoffs(morning)
    assert collect_sorted_rows(nearby_df, "seq", "n_before", "n_after", "wait_ms") == [
        (1, 0, 1, 120_000),
        *((seq, 0, 0, None) for seq in (2, 3, 4)),
        (5, 0, 1, 600_000),
    ]


def test_hotspots_and_slow_trips(morning):
    assert collect_sorted_rows(congestion.congestion_hotspots(morning)) == [
        (10, 1, 5, 5, 4, 1, 0.25)
    ]
    slow_df = congestion.slow_trips(morning, min_trips=4)
    assert collect_sorted_rows(
        slow_df, "seq", "n_trips", "median_secs", "slowdown"
    ) == [(5, 4, 350, 900 / 350)]


def test_all_time_tip_maximums_carry_over_to_day_with_lower_tips(spark):
    trips_df = create_trips_df(
        spark, [*MORNING_TRIPS, make_trip(at("10:00", 2), start=(7, 5), tip_amount=3.0)]
    )
    assert collect_sorted_rows(tips.best_daily_tips(trips_df)) == [
        (at("00:00"), "B", 9, at("00:00"), "B", 9),
        (at("00:00", 2), "A", 3, at("00:00"), "B", 9),
    ]
    top_cells = collect_sorted_rows(tips.top_tip_cells(trips_df))
    assert [(day.day, *rest) for day, *rest in top_cells] == [
        (1, 1, 5, 5, 9, 5),
        (2, 1, 5, 5, 9, 5),
        (2, 2, 7, 5, 3, 6),
    ]
    top_routes = collect_sorted_rows(
        tips.tip_hall_of_fame(trips_df), "rank", "route_key", "max_tip"
    )
    assert top_routes == [(1, "5_5_5_5", 9), (2, "5_5_6_5", 4), (3, "7_5_157_161", 3)]


def test_streaming_jobs_write_labeled_output(folder):
    batches = MORNING_TRIPS[:2], MORNING_TRIPS[2:]
    joined_df = process_batches(
        AreaProfitability(folder / "profit"), *batches
    ).joined.read()
    assert collect_sorted_rows(
        joined_df, "label", "profit_seq", "empty_seq", "profitability"
    ) == [
        ("Q2", 2, 2, 11),
        ("Q2", 3, 2, 10),
        ("Q2", 4, 4, 9.75),
    ]
    alerts_table = process_batches(IdleMeanAlerts(folder / "idle"), *batches).alerts
    assert collect_sorted_rows(alerts_table.read()) == [("Q3", 2, 1_200_000)]
    chains_table = process_batches(CongestedCells(folder / "chains"), *batches).chains
    assert collect_sorted_rows(chains_table.read()) == [("Q4", 1, 4, 5, 5)]


def test_quarantine_preserves_unusual_file_names(spark, tmp_path):
    file_names = "dépôt 7.csv.gz", "plain.csv.gz", "x" * 300
    lines_df = create_lines_df(spark, **dict.fromkeys(file_names, ["made-up damage"]))
    write_archive(lines_df, f"{tmp_path}/archive")
    load_result = loads.load_archive(spark, f"{tmp_path}/archive", f"{tmp_path}/loaded")
    assert collect_sorted_rows(load_result.quarantine, "file_name") == [
        (name,) for name in file_names
    ]
    assert load_result.trips.isEmpty()
