"""Backfills write historical rows as they are read: no task buffers its partition in memory."""

from datetime import timedelta

import pytest

from farelane.queries import live
from farelane.session import defaults
from farelane.sources.replay import DELIVERIES_SETTING
from tests.compare import collect_sorted_rows
from tests.made_up import at, add_sequence_numbers, make_trip, write_tables
from tests.metrics import collect_task_metrics

pytestmark = pytest.mark.usefixtures("few_partitions")


def run_backfill(
    spark, folder, query, trips: list[dict]
) -> tuple[list[tuple], list[int]]:
    """Return the query's rows and the peak execution memory of each task that copied all trips."""
    write_tables(folder, add_sequence_numbers(trips))
    rows = []
    tasks = collect_task_metrics(
        spark, lambda: rows.extend(collect_sorted_rows(query(spark, str(folder))))
    )
    return rows, [
        task.peakExecutionMemory()
        for task in tasks
        if task.inputMetrics().recordsRead()
        == task.outputMetrics().recordsWritten()
        == len(trips)
    ]


@pytest.mark.parametrize("deliveries", [2, 3])
def test_median_takings_backfill_does_not_buffer_trips(spark, tmp_path, deliveries):
    trips = [make_trip(start=(5, 5), fare_amount=float(fare)) for fare in range(1, 10)]
    with defaults(spark, {DELIVERIES_SETTING: str(deliveries)}):
        rows, peak_memory = run_backfill(
            spark, tmp_path, live.live_approx_median_takings, trips
        )
    assert rows == [(at("10:10").date(), 9, 9, 9, 7.0)]
    assert peak_memory == [0]


def test_custom_report_backfill_does_not_buffer_trips(spark, tmp_path):
    trips = [make_trip(at("10:00") + n * timedelta(minutes=20)) for n in range(6)]
    rows, peak_memory = run_backfill(
        spark, tmp_path, live.live_custom_trip_functions, trips
    )
    assert rows == [(at("00:00"), "under 15 min", 5, 4000, 1000)]
    assert peak_memory == [0]


def test_expiring_congestion_backfill_does_not_buffer_trips(spark, tmp_path):
    dropoffs = ["10:00", "10:30", "11:00", "11:30", "12:30"]
    trips = [
        make_trip(time, trip_time_in_secs=60.0 * n)
        for n, time in enumerate(dropoffs, 1)
    ]
    trips += [make_trip(medallion=None)]
    rows, peak_memory = run_backfill(
        spark, tmp_path, live.live_expiring_congestion, trips
    )
    assert rows == [(1, 4, 155, 163)]
    assert peak_memory == [0]


def test_late_trips_backfill_does_not_buffer_trips(spark, tmp_path):
    trips = [
        make_trip(time)
        for time in ["10:00", "10:10", "10:30", "10:20", "10:30", "10:40"]
    ]
    rows, peak_memory = run_backfill(spark, tmp_path, live.live_late_trips, trips)
    assert rows == [(4, at("10:20"), at("10:30"), 600_000)]
    assert peak_memory == [0]
