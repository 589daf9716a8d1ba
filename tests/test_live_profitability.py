"""Test that the streaming profitability job emits each pair once and runs each batch step once."""

from unittest.mock import patch

import pytest

from farelane.functions.times import QUARTER_HOUR
from farelane.plans import profit
from farelane.sinks.tables import is_in_periods, collect_periods
from farelane.streaming.carry import KeyedState
from farelane.streaming.job import Batch
from farelane.streaming.profit import AreaProfitability
from tests.compare import assert_matches_statement, collect_sorted_rows
from tests.feeding import process_batches, replay_each_batch
from tests.made_up import (
    at,
    add_sequence_numbers,
    make_trip,
    create_trips_df,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

STAND_CELL = (157, 161)


def make_stand_trip(dropoff, medallion: str | None, **overrides) -> dict:
    return make_trip(
        dropoff, start=STAND_CELL, end=STAND_CELL, medallion=medallion, **overrides
    )


def test_batch_joins_once_and_reads_empty_taxi_state_once(folder):
    job = AreaProfitability(folder)
    with (
        patch.object(profit, "interval_join", wraps=profit.interval_join) as join_spy,
        patch.object(job.empties, "opened_by", wraps=job.empties.opened_by) as read_spy,
    ):
        process_batches(
            job, [make_stand_trip("09:00", "A"), make_stand_trip("10:00", "A")]
        )
    assert collect_sorted_rows(job.result(), "profit_seq", "empty_seq") == [(2, 2)]
    assert (join_spy.call_count, read_spy.call_count) == (1, 1)


def test_emits_each_pair_once_across_batches_with_late_duplicate_and_incomplete_trips(
    folder, tmp_path
):
    first_batch = [
        make_stand_trip("09:00", "A"),
        make_stand_trip("09:00", "B"),
        make_stand_trip("10:00", "A"),
    ]
    second_batch = [
        *[make_stand_trip("10:14:59", "B")] * 2,
        make_stand_trip("09:45:01", "C"),
        make_stand_trip("09:45", "D"),
        make_stand_trip("10:01", None),
        make_stand_trip("10:02", "E", pickup_datetime=None),
        make_stand_trip("10:15", "C", tip_amount=None),
        make_stand_trip("18:00", "A"),
    ]
    write_tables(tmp_path, add_sequence_numbers(first_batch + second_batch))
    job = process_batches(
        replay_each_batch(AreaProfitability(folder / "job")),
        first_batch,
        [],
        second_batch,
    )
    assert {(3, 3), (3, 4), (4, 3), (4, 4)} < set(
        collect_sorted_rows(job.result(), "profit_seq", "empty_seq")
    )
    assert_matches_statement(job.result(), "live_area_profitability", tmp_path)


def test_state_stores_latest_row_per_key_including_null_values_without_sorting(
    spark, folder
):
    state = KeyedState(folder, ["key"], "key string, value int")

    def get_previous_values(batch_id: int, *rows: tuple) -> list[tuple]:
        df = spark.createDataFrame(rows, "seq bigint, key string, value int")
        lagged_df = state.previous(
            df, ["seq"], Batch(batch_id, df, {"size": len(rows)}), was="value"
        )
        return collect_sorted_rows(lagged_df, "seq", "was")

    with patch.object(state.table, "record", wraps=state.table.record) as record_spy:
        get_previous_values(
            0, (1, "a", 1), (2, "a", None), (3, "b", 3), (3, "b", 3), (4, None, 4)
        )
    assert (
        "Sort"
        not in record_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert get_previous_values(1, (5, "a", 5), (6, "b", 6), (7, None, 7)) == [
        (5, None),
        (6, 3),
        (7, None),
    ]


def test_filters_rows_by_periods_overlapping_source_time_ranges(spark):
    times = [
        at("10:00").replace(year=1968),
        at("10:00"),
        at("10:29:59"),
        at("10:30"),
        at("09:44"),
    ]
    trips_df = create_trips_df(spark, [make_trip(time) for time in times])
    periods_expr = collect_periods(
        "dropoff_datetime", QUARTER_HOUR, QUARTER_HOUR, QUARTER_HOUR
    )
    for source_filter, expected in (("seq <= 2", [(1,), (2,), (3,)]), ("false", [])):
        (periods,) = trips_df.filter(source_filter).agg(periods_expr).first()
        filtered_df = trips_df.filter(
            is_in_periods("dropoff_datetime", QUARTER_HOUR, periods)
        )
        assert collect_sorted_rows(filtered_df, "seq") == expected
