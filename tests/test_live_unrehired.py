"""The event-time clock and the next-trip lookup avoid redundant work per trip."""

from datetime import timedelta
from itertools import accumulate
from unittest.mock import patch

import pytest

from farelane import schema
from farelane.operators.slicing import SlicePlan
from farelane.streaming import idle
from farelane.streaming.job import Batch
from tests.compare import assert_matches_statement, collect_column, collect_sorted_rows
from tests.feeding import process_batches, replay_each_batch
from tests.made_up import at, create_df, add_sequence_numbers, make_trip, write_tables

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.mark.parametrize(
    "numbers, is_crowded",
    [(range(-100, 100), False), ([-(2**63), *range(198), 2**63 - 1], True)],
)
def test_clock_searches_for_slices_only_in_skewed_blocks(
    spark, folder, tiny_slices, numbers, is_crowded
):
    times = [at("10:00") + timedelta(seconds=n - n * n % 37) for n in range(200)]
    trips = [make_trip(time, seq=seq) for seq, time in zip(numbers, times, strict=True)]
    trips[100]["dropoff_datetime"], times[100] = None, times[99]
    job = idle.UnrehiredTaxis(folder)
    trips_df = create_df(spark, trips, schema.TRIPS)
    batch_stats = dict(zip(job.facts(), trips_df.agg(*job.facts().values()).first()))
    with patch.object(
        SlicePlan, "_search", autospec=True, side_effect=SlicePlan._search
    ) as search_spy:
        clock_df, _ = job.run_clock(
            Batch(0, trips_df, {"size": len(trips), **batch_stats}), {}
        )
    assert clock_df.columns == [*trips_df.columns, "clock"]
    assert collect_column(clock_df, "clock") == list(accumulate(times, max))
    assert search_spy.called == is_crowded


def test_small_batch_skips_block_join_and_prunes_columns_before_shuffle(folder):
    with patch.object(idle, "materialize", wraps=idle.materialize) as materialize_spy:
        process_batches(idle.UnrehiredTaxis(folder), [make_trip()])
    materialized_dfs = (call.args[0] for call in materialize_spy.call_args_list)
    clock_plan, plan_node = (
        df._jdf.queryExecution().optimizedPlan() for df in materialized_dfs
    )
    assert "Join" not in clock_plan.toString()
    while plan_node.nodeName() != "Window":
        plan_node = plan_node.child()
    shuffled_columns = set(plan_node.child().schema().fieldNames())
    assert "deadline" in shuffled_columns
    assert not shuffled_columns & {
        "medallion",
        "ending_cell_x",
        "start_cell_x",
        "clock",
    }


def test_alerts_handle_late_duplicate_and_incomplete_trips(folder, tmp_path):
    rehire_route = {"start": (157, 161), "end": (9, 9)}
    first_batch = [
        make_trip("10:00"),
        make_trip("10:00"),
        *[make_trip("10:00", medallion="B")] * 2,
    ]
    second_batch = [
        make_trip("23:00", medallion=None),
        make_trip(dropoff_datetime=None, medallion="B", **rehire_route),
        make_trip("10:14:59", **rehire_route),
        make_trip("10:15:01", medallion=""),
        make_trip("10:05", medallion="B", **rehire_route),
    ]
    write_tables(tmp_path, add_sequence_numbers(first_batch + second_batch))
    job = process_batches(
        replay_each_batch(idle.UnrehiredTaxis(folder / "job")),
        first_batch,
        [],
        second_batch,
    )
    assert collect_sorted_rows(job.result(), "seq") == [(3,), (4,)]
    assert collect_sorted_rows(job.open_waits.read(), "seq", "medallion") == [
        (7, "A"),
        (8, ""),
        (9, "B"),
    ]
    assert_matches_statement(job.result(), "live_unrehired_taxis", tmp_path)
