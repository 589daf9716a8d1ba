"""Tests for streaming jobs across batches: recovery, corrections, state eviction and logging."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farelane import schema
from farelane.functions.times import HOUR, QUARTER_HOUR
from farelane.operators.joins import interval_join
from farelane.operators.windows import with_watermark
from farelane.plans import tips
from farelane.sinks.console import with_label
from farelane.sinks.tables import BatchMetadataStore, TextReport
from farelane.sources.messages import message_trips
from farelane.streaming.congestion import ExpiringCongestion
from farelane.streaming.consumer import FourReports, WallClockReports
from farelane.streaming.custom import PerBatchJob
from farelane.streaming.idle import IdleSumAlerts, UnrehiredTaxis
from farelane.streaming.routes import HoppingTopRoutes, RouteLeaderboard, TopRoutes
from farelane.streaming.tables import IngestMessages, LateTrips
from farelane.streaming.tips import BestTippedTaxi, CellTipRecords, DailyTips
from tests.compare import collect_column, collect_sorted_rows
from tests.feeding import Inbox, crash, process_batches, replay_each_batch
from tests.made_up import at, create_df, make_message, add_sequence_numbers, make_trip

pytestmark = pytest.mark.usefixtures("few_partitions")


def test_ordered_job_is_exactly_once_after_mid_batch_crash(spark, folder, monkeypatch):
    inbox = Inbox(spark, Path(folder.path) / "trips", schema.TRIPS)
    trips = add_sequence_numbers(
        [make_trip(tip_amount=tip) for tip in (2.0, 1.0, 5.0, 3.0)]
    )
    CellTipRecords(folder).catch_up(inbox.deliver(trips[:1]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(BatchMetadataStore, "write", crash)
        CellTipRecords(folder).catch_up(inbox.deliver(trips[1:3]))
    job = CellTipRecords(folder)
    job.catch_up(inbox.deliver(trips[3:]))
    assert collect_column(job.result(), "max_tip") == [2, 2, 5, 5]


def test_windowed_job_is_exactly_once_after_mid_batch_crash(folder, topic, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(TextReport, "replace", crash)
        TopRoutes(folder).catch_up(message_trips(topic.send(make_trip(), make_trip())))
    job = TopRoutes(folder)
    job.catch_up(message_trips(topic.send(make_trip())))
    assert collect_sorted_rows(job.result(), "n_trips") == [(3,)]
    assert ("(163.0155.0161.0157.0,3)",) in collect_sorted_rows(job.report.read())


def test_rejects_trips_out_of_arrival_order(spark, folder):
    job = process_batches(CellTipRecords(folder), [make_trip(), make_trip()])
    with pytest.raises(ValueError, match="seq order"):
        job.process(
            job.prepare(
                create_df(spark, add_sequence_numbers([make_trip()], 2), schema.TRIPS)
            ),
            1,
        )


def test_ingest_deduplicates_messages_and_quarantines_malformed_payloads(folder, topic):
    # The malformed payloads are synthetic.
    IngestMessages(folder).catch_up(
        topic.send(make_trip(), b"\xff\xfe", None, b"", "cut,off")
    )
    job = IngestMessages(folder)
    job.catch_up(
        topic.deliver(
            [
                make_message(0, make_trip()),
                make_message(1, b"\xff\xfe"),
                make_message(5, make_trip()),
            ]
        )
    )
    assert collect_sorted_rows(job.result(), "msg_offset") == [(0,), (5,)]
    assert collect_sorted_rows(
        job.quarantine(), "msg_partition", "msg_offset", "payload", "reason"
    ) == [
        (0, 1, b"\xff\xfe", "bad_encoding"),
        (0, 4, b"cut,off", "field_count"),
    ]


def test_ingest_consumers_ignore_orphan_files_from_failed_tasks(folder, topic):
    job = IngestMessages(folder / "ingest")
    job.catch_up(topic.send(make_trip()))
    (committed_file,) = Path(job.folder.path).glob("messages/*/*.parquet")
    committed_file.with_name("part-orphan.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert collect_sorted_rows(
        TopRoutes(folder / "routes").backfill([job.trips()]), "n_trips"
    ) == [(1,)]
    assert job.result().count() == 1


def test_late_trip_uses_its_own_half_hour_window_across_midnight(folder):
    first_batch = [
        make_trip("23:50"),
        make_trip(at("00:05", 2)),
        make_trip(at("12:00", 5)),
    ]
    job = process_batches(
        RouteLeaderboard(folder, k=2),
        first_batch,
        [make_trip(at("00:10", 2)), make_trip("23:55")],
    )
    assert collect_sorted_rows(job.counts.read(), "label", "seq", "n_trips") == [
        ("Q1", seq, n) for seq, n in enumerate([1, 2, 1, 3, 2], 1)
    ]
    assert collect_sorted_rows(job.result(), "rank", "seq") == [(1, 4), (2, 2)]


def test_refund_promotes_unchanged_taxi_to_best_tipped_in_window(folder, topic):
    job = BestTippedTaxi(folder)
    job.catch_up(
        message_trips(topic.send(make_trip(tip_amount=9.0), make_trip(medallion="B")))
    )
    assert collect_sorted_rows(job.result()) == [(at("10:00"), "A", 9)]
    job.catch_up(message_trips(topic.send(make_trip(tip_amount=-8.0))))
    assert collect_sorted_rows(job.result()) == [(at("10:00"), "B", 2)]


def test_late_refund_corrects_best_taxi_day(folder, topic):
    job = replay_each_batch(DailyTips(folder))
    first_batch = [make_trip(tip_amount=9.0), make_trip(at("10:00", 4), medallion="B")]
    job.catch_up(message_trips(topic.send(*first_batch)))
    job.catch_up(message_trips(topic.send(make_trip(tip_amount=-8.0))))
    assert collect_sorted_rows(job.result().drop("window_start")) == [
        ("A", 1, False),
        ("B", 2, True),
    ]
    assert collect_sorted_rows(job.best.read(), "label", "medallion") == [
        ("Q5", "A"),
        ("Q5", "B"),
    ]


def test_late_trip_can_retract_idle_alerts(spark, folder):
    def process_batch(batch_id: int, *trips: dict) -> None:
        messages = [
            make_message(10 * batch_id + n, record) for n, record in enumerate(trips)
        ]
        job.process(
            job.prepare(message_trips(create_df(spark, messages, schema.MESSAGES))),
            batch_id,
        )

    job = IdleSumAlerts(folder)
    after_midnight = at("00:20", 2)
    process_batch(0, make_trip("23:55"), make_trip(after_midnight))
    assert (
        collect_sorted_rows(job.report.read())
        == [("ALERT TIME IDLE BIGGER THAN 10 MINUTES: 15",)] * 60
    )
    process_batch(1, make_trip(after_midnight, "20:00"))
    assert (
        collect_sorted_rows(job.report.read())
        == collect_sorted_rows(job.result())
        == []
    )


def test_other_taxis_advance_event_time_past_idle_taxi_deadline(folder):
    job = process_batches(
        UnrehiredTaxis(folder),
        [make_trip("10:00")],
        [make_trip("10:15:01", medallion="B")],
    )
    assert collect_sorted_rows(job.result(), "seq", "deadline") == [(1, at("10:15"))]
    assert collect_sorted_rows(job.open_waits.read(), "seq") == [(2,)]


def test_expired_and_completed_chains_are_evicted_from_state(folder):
    def make_trip_with_duration(duration_secs: float, dropoff: str) -> dict:
        return make_trip(dropoff, trip_time_in_secs=duration_secs)

    # The chain starting at trip 2 expires at trip 3, but trip 2 remains part of trip 1's chain.
    job = process_batches(
        ExpiringCongestion(folder),
        [
            make_trip_with_duration(1.0, "10:00"),
            make_trip_with_duration(2.0, "07:00"),
            make_trip_with_duration(3.0, "09:00"),
        ],
        [make_trip_with_duration(4.0, "11:59:59")],
    )
    assert collect_sorted_rows(job.result(), "first_seq", "last_seq") == [(1, 4)]
    assert collect_sorted_rows(job.members.latest(), "seq") == [(4,)]


def test_each_trip_is_routed_to_exactly_one_table(folder):
    null_dropoff_trip = make_trip(dropoff_datetime=None)
    batches = (
        [null_dropoff_trip],
        [make_trip("10:10")],
        [make_trip("10:09"), make_trip("10:08:59"), null_dropoff_trip],
    )
    job = process_batches(LateTrips(folder, delay=timedelta(minutes=1)), *batches)
    assert collect_sorted_rows(job.on_time.read(), "seq") == [(2,), (3,)]
    assert collect_sorted_rows(job.set_aside.read(), "seq") == [(1,), (4,), (5,)]
    assert collect_sorted_rows(job.result()) == [(4, at("10:08:59"), at("10:09"), 1000)]


def test_prints_rankings_and_drops_trips_beyond_allowed_lateness(folder, topic, capsys):
    job = HoppingTopRoutes(folder)
    (query,) = job.start(
        message_trips(topic.stream, timedelta(hours=1)), timedelta(seconds=0.1)
    )
    try:
        for dropoff in ("15:00", "15:01", "10:00"):
            topic.send(make_trip(dropoff))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "n_trips") == [(2,)] * 6
    assert (
        "Top routes from 2024-03-01 15:00:00 (155_163_157_161,2)"
        in capsys.readouterr().out
    )


def test_main_consumer_writes_four_reports_and_fresh_run_resets_them(
    spark, folder, topic
):
    job = FourReports.at(spark, (folder / "out").path)
    job.catch_up(
        topic.send(
            make_trip("10:00"), make_trip("10:29", tip_amount=1.25), "made-up damage"
        )
    )
    lines_by_report = {
        name: [
            line
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]
        for name in job.reports
        for part_files in [
            sorted(Path(job.folder.path, name, "report").rglob("part-*"))
        ]
    }
    assert lines_by_report == {
        "top_routes": [
            "(163.0155.0161.0157.0,2)",
            "(-------------------------------------Fri Mar 01 10:30:00 UTC 2024,0)",
        ],
        "idle_alerts": ["ALERT TIME IDLE BIGGER THAN 10 MINUTES: 19"] * 60,
        "route_tips": ["(163.0155.0161.0157.0,2.0)", "(163.0155.0161.0157.0,3.25)"],
        "best_taxi": [
            "(A,3.25)",
            "(---------------------Fri Mar 01 10:30:00 UTC 2024,0.0)",
        ],
    }
    fresh_job = FourReports.at(spark, (folder / "out").path, fresh=True)
    assert collect_sorted_rows(fresh_job.result(), "n_lines") == [(0,)] * 4


def test_main_consumer_handles_live_topic_with_lagging_partitions(folder, topic):
    job = FourReports(folder, partitions=[0, 1])
    queries = job.start(topic.stream, timedelta(seconds=0.2))
    try:
        for offset, partition in ((2, 1), (1, 0)):
            topic.deliver(
                [make_message(offset, make_trip(tip_amount=float(offset)), partition)]
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    job.finish()
    assert collect_sorted_rows(job.reports["top_routes"].result(), "n_trips") == [(2,)]
    assert collect_sorted_rows(
        job.reports["route_tips"].result(), "msg_offset", "tips"
    ) == [(1, 1), (2, 3)]


def test_wall_clock_report_windows_ignore_event_time(folder, topic):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    job = WallClockReports(folder)
    job.catch_up(topic.send(make_trip(at("10:00", 1)), make_trip(at("10:10", 2))))
    rows = collect_sorted_rows(job.result(), "report", "report_line", "window_start")
    assert [row[:2] for row in rows] == [
        ("best_taxi", "(A,4.0)"),
        *[("idle_alerts", "ALERT TIME IDLE BIGGER THAN 10 MINUTES: 1440")] * 60,
        ("top_routes", "(163.0155.0161.0157.0,2)"),
    ]
    assert all(
        window_start >= started_at - timedelta(minutes=1) for *_, window_start in rows
    )


def test_per_batch_job_is_stateless(folder):
    job = PerBatchJob(
        folder, tips.best_tipped_taxi, "medallion string, tips double", "Q5"
    )
    process_batches(
        job,
        [make_trip(), make_trip()],
        [make_trip(), make_trip(medallion="B", tip_amount=3.0)],
    )
    assert collect_sorted_rows(job.result()) == [(0, "A", 4), (1, "B", 3)]


def test_ingest_keeps_messages_regardless_of_broker_timestamp(folder, topic):
    job = IngestMessages(folder)
    for offset, year in enumerate([2999, 2024, 1969]):
        job.catch_up(
            topic.deliver(
                [make_message(offset, make_trip(), received_at=datetime(year, 1, 1))]
            )
        )
    assert job.result().count() == 3


def test_interval_join_of_watermarked_streams_with_label(spark, folder):
    inbox = Inbox(spark, Path(folder.path) / "trips", schema.TRIPS)
    stream_df = inbox.deliver(
        add_sequence_numbers(
            [make_trip("10:00"), make_trip("10:24:59"), make_trip("10:25")]
        )
    )
    dropoffs_df = stream_df.selectExpr(
        "medallion", "seq AS ended", "dropoff_datetime"
    ).filter("ended = 1")
    pickups_df = stream_df.selectExpr("medallion", "seq AS started", "pickup_datetime")
    time_cols = "dropoff_datetime", "pickup_datetime"
    watermarked_dfs = (
        with_watermark(df, time_col, HOUR)
        for df, time_col in zip((dropoffs_df, pickups_df), time_cols)
    )
    joined_df = interval_join(
        *watermarked_dfs, ["medallion"], *time_cols, QUARTER_HOUR
    ).select("ended", "started")
    writer = (
        with_label(joined_df, "near")
        .writeStream.trigger(availableNow=True)
        .format("memory")
    )
    checkpoint_path = (folder / "checkpoint").path
    writer.start(
        queryName="near", checkpointLocation=checkpoint_path
    ).awaitTermination()
    assert collect_sorted_rows(spark.table("near")) == [("near", 1, 1), ("near", 1, 2)]
