"""Test that history lookups find all stored trips in range while shuffling few batch rows."""

from datetime import timedelta

import pytest

from farelane.functions.times import DAY, HALF_HOUR, HOUR
from farelane.schema import EVENT_TIME, EVENT_TYPES, TAXI
from farelane.streaming import carry
from farelane.streaming.job import MAX_BROADCAST_BATCH, Batch
from farelane.streaming.routes import RouteLeaderboard
from tests.compare import collect_column, collect_sorted_rows
from tests.feeding import process_batches, replay_each_batch
from tests.made_up import at, make_trip, create_trips_df
from tests.metrics import collect_task_metrics

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture(params=["by period", "by day"])
def any_filing(request, monkeypatch):
    if request.param == "by day":
        monkeypatch.setattr(carry, "MAX_PERIODS_PER_BATCH", 0)


def make_large_batch(
    spark, history: carry.TimeRangeBuffer, batch_id: int, trips: list[dict]
) -> Batch:
    """Build a batch whose reported size exceeds the broadcast threshold."""
    trips_df = create_trips_df(spark, trips)
    agg_exprs = history.facts()
    stats = dict(zip(agg_exprs, trips_df.agg(*agg_exprs.values()).first()))
    return Batch(batch_id, trips_df, {"size": MAX_BROADCAST_BATCH + 1, **stats})


def build_history(
    folder, trips: list[dict], lookback: timedelta, lookahead: timedelta
) -> carry.TimeRangeBuffer:
    history = carry.TimeRangeBuffer(
        folder, f"{EVENT_TYPES}, medallion string", EVENT_TIME, lookback, lookahead
    )
    initial_batch = make_large_batch(folder.spark, history, 0, trips)
    history.add(initial_batch.rows, initial_batch)
    return history


def test_lookup_does_not_shuffle_trips_outside_stored_time_range(
    spark, folder, any_filing
):
    history = build_history(folder, [make_trip("23:50")], HALF_HOUR, timedelta(0))
    out_of_range_trips = [
        make_trip(at("12:00", 3), medallion=str(n)) for n in range(500)
    ]
    batch = make_large_batch(
        spark, history, 1, [make_trip(at("00:10", 2)), *out_of_range_trips]
    )
    history.add(batch.rows, batch)
    results = []
    task_metrics = collect_task_metrics(
        spark, lambda: results.append(history.near(batch.rows, TAXI, batch))
    )
    assert collect_sorted_rows(results[0], "seq") == [(1,)]
    assert (
        sum(metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics)
        < 10
    )


@pytest.mark.parametrize("reach", [7 * HOUR, 1.5 * DAY])
def test_lookup_finds_stored_trips_at_both_range_boundaries(
    spark, folder, any_filing, reach
):
    dropoff_by_taxi = {
        "early": at("23:59", 10) - reach,
        "late": at("23:59", 10) + reach,
    }
    stored_trips = [
        make_trip(at("23:59", 10), medallion=taxi)
        for taxi in (*dropoff_by_taxi, "other", None)
    ]
    history = build_history(folder, stored_trips, reach, reach)
    new_trips = [
        make_trip(dropoff, medallion=taxi) for taxi, dropoff in dropoff_by_taxi.items()
    ]
    batch = make_large_batch(spark, history, 1, [*new_trips, stored_trips[-1]])
    assert collect_sorted_rows(history.near(batch.rows, TAXI, batch), "seq") == [
        (1,),
        (2,),
    ]


def test_route_counts_handle_duplicate_late_and_incomplete_trips_across_batches(
    folder, any_filing
):
    pre_epoch_trip = make_trip(at("23:59").replace(year=1968))
    first_batch = [
        make_trip("23:50"),
        make_trip("23:50"),
        pre_epoch_trip,
        make_trip(dropoff_datetime=None),
    ]
    second_batch = [
        make_trip(at("00:19:59", 2)),
        make_trip(at("00:20", 2)),
        make_trip(pickup_latitude=None),
        pre_epoch_trip,
    ]
    job = process_batches(
        replay_each_batch(RouteLeaderboard(folder)), first_batch, [], second_batch
    )
    assert collect_column(job.counts.read(), "n_trips") == [1, 2, 1, 3, 2, 2]
