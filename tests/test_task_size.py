"""Tests that large batches use more tasks, not larger ones, even with few shuffle partitions."""

from datetime import timedelta

import pytest

from farelane.queries import history, live
from farelane.session import defaults
from tests.compare import assert_matches_statement, collect_sorted_rows
from tests.made_up import at, add_sequence_numbers, make_trip, write_tables
from tests.metrics import collect_task_metrics

pytestmark = pytest.mark.usefixtures("few_partitions")

# With two batches and only two partitions, a task would get at least a quarter of the trips.
NUM_TRIPS = 16_000
SMALL_TASK_CONFIG = {
    "spark.farelane.taskRows": "800",
    "spark.farelane.minSliceRows": "150",
}


def run_backfill(spark, folder, query, trips: list[dict]) -> tuple[list[tuple], int]:
    """Run the query and return its rows and the maximum shuffle records read by any task."""
    write_tables(folder, add_sequence_numbers(trips))
    rows = []
    with defaults(spark, SMALL_TASK_CONFIG):
        task_metrics = collect_task_metrics(
            spark, lambda: rows.extend(collect_sorted_rows(query(spark, str(folder))))
        )
    return rows, max(
        metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
    )


def test_large_batch_watermark_uses_small_tasks(spark, tmp_path):
    times = [at("10:00") + timedelta(seconds=n) for n in range(NUM_TRIPS - 1)]
    trips = [make_trip(time) for time in [*times, times[-2]]]
    rows, max_task_rows = run_backfill(spark, tmp_path, live.live_late_trips, trips)
    assert rows == [(NUM_TRIPS, times[-2], times[-1], 1000)]
    assert max_task_rows < NUM_TRIPS / 6


@pytest.mark.parametrize(
    "name", ["route_tip_totals", "slow_trips", "pickups_near_dropoffs"]
)
def test_report_is_unchanged_with_more_tasks_than_partitions(
    spark, awkward_tables, tiny_slices, name
):
    with defaults(spark, {"spark.farelane.taskRows": "50"}):
        result_df = getattr(history, name)(spark, awkward_tables)
        assert_matches_statement(result_df, name, awkward_tables)


def test_large_batch_trip_matching_uses_small_tasks(spark, tmp_path):
    trips = [
        make_trip(
            at("01:00") + n // 400 * timedelta(minutes=20), medallion=f"taxi {n % 400}"
        )
        for n in range(NUM_TRIPS)
    ]
    rows, max_task_rows = run_backfill(
        spark, tmp_path, live.live_custom_trip_functions, trips
    )
    num_pairs = NUM_TRIPS - 400
    assert rows == [
        (at("00:00"), "under 15 min", num_pairs, 800 * num_pairs, 200 * num_pairs)
    ]
    assert max_task_rows < NUM_TRIPS / 6


def test_large_batch_chain_detection_uses_small_tasks(spark, tmp_path):
    trips = [
        make_trip(
            at("01:00") + n // 100 * timedelta(minutes=5),
            medallion=f"taxi {n % 100}",
            trip_time_in_secs=float(n),
        )
        for n in range(NUM_TRIPS)
    ]
    rows, max_task_rows = run_backfill(
        spark, tmp_path, live.live_expiring_congestion, trips
    )
    assert rows == [(seq, seq + 300, 155, 163) for seq in range(1, NUM_TRIPS - 299)]
    assert max_task_rows < NUM_TRIPS / 6
