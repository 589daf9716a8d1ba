"""Test that a micro-batch processes only its own keys and periods, regardless of state size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelane import schema
from farelane.functions.times import HALF_HOUR
from farelane.operators.running import total
from farelane.streaming.carry import TimeRangeBuffer, KeyedState
from farelane.streaming.congestion import CongestedCells
from farelane.streaming.idle import IdleMeanAlerts
from farelane.streaming.job import Batch
from farelane.streaming.tables import TaxiState
from farelane.streaming.tips import DailyTips, TipHallOfFame
from tests.compare import collect_sorted_rows
from tests.feeding import Inbox, replay_each_batch
from tests.made_up import at, add_sequence_numbers, make_trip, create_trips_df

pytestmark = pytest.mark.usefixtures("few_partitions")


def count_rows_written(table, batch_id: int) -> int:
    files = Path(table.folder.path).glob(f"**/batch={batch_id}/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_single_row_batch_does_not_shuffle_or_rewrite_large_state(spark, folder):
    state = KeyedState(folder, ["key"], "key bigint, amount bigint")
    state.table.record(
        spark.range(1_000_000).selectExpr("id AS key", "id AS amount"), 0
    )
    batch_df = spark.createDataFrame(
        [(1, 7, 5)], "seq bigint, key bigint, value bigint"
    )
    batch = Batch(1, batch_df, {"size": 1})
    assert collect_sorted_rows(
        state.running(batch_df, ["seq"], batch, amount=total("value")), "amount"
    ) == [(12,)]
    assert count_rows_written(state.table, 1) == 1
    lookup_df = state.table.look_up(batch.keys_in(batch_df, ["key"]), 1)
    plan = lookup_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]


@pytest.mark.parametrize(
    "job_type, table_of, changed, expected",
    [
        (IdleMeanAlerts, lambda job: job.last_trips.table, "true", [(51, 1_200_000)]),
        (CongestedCells, lambda job: job.unfinished, "true", []),
        (TipHallOfFame, lambda job: job.records, "rank = 1", [("7_5_157_161", 9, 1)]),
        (DailyTips, lambda job: job.totals, "is_best", [(at("00:00"), "7", 11, True)]),
        (
            TaxiState,
            lambda job: job.taxis,
            "n_trips > 1",
            [("7", 51, at("10:40"), 2, 11)],
        ),
    ],
)
def test_batch_writes_only_updated_key_and_replay_is_idempotent(
    spark, folder, job_type, table_of, changed, expected
):
    initial_trips = [make_trip(start=(n, 5), medallion=str(n)) for n in range(1, 51)]
    trips = add_sequence_numbers(
        [
            *initial_trips,
            make_trip("10:40", start=(7, 5), medallion="7", tip_amount=9.0),
        ]
    )
    source = Inbox(spark, Path(folder.path) / "trips", schema.TRIPS)
    job = replay_each_batch(job_type(folder))
    result_df = job.backfill(map(source.deliver, [trips[:50], trips[50:]]))
    assert [count_rows_written(table_of(job), batch_id) for batch_id in (0, 1)] == [
        50,
        1,
    ]
    assert (
        collect_sorted_rows(
            result_df.filter(changed).drop("last_longitude", "last_latitude")
        )
        == expected
    )


def test_batch_reads_only_periods_within_its_time_range(spark, folder):
    history = TimeRangeBuffer(
        folder, schema.EVENT_TYPES, schema.EVENT_TIME, HALF_HOUR, 0 * HALF_HOUR
    )

    def make_batch(batch_id: int, *dropoffs) -> Batch:
        trips_df = create_trips_df(spark, [make_trip(dropoff) for dropoff in dropoffs])
        agg_exprs = {"size": F.count("*"), **history.facts()}
        return Batch(
            batch_id,
            trips_df,
            dict(zip(agg_exprs, trips_df.agg(*agg_exprs.values()).first())),
        )

    initial_batch = make_batch(0, "08:00", "09:15", "22:40")
    history.add(initial_batch.rows, initial_batch)
    scanned_df = history.opened_by(make_batch(1, "23:00"))
    assert len(scanned_df.inputFiles()) == 1 and collect_sorted_rows(
        scanned_df, "seq"
    ) == [(3,)]
    batch_with_late_trip = make_batch(1, at("09:00", 3), "09:20")
    assert collect_sorted_rows(history.opened_by(batch_with_late_trip), "seq") == [(2,)]
