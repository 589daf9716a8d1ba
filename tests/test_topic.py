"""Tests for topic reads: cross-partition ordering, rate limits, late files and console output."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from farelane import schema
from farelane.sinks.tables import BatchMetadataStore
from farelane.sources.messages import MessageSource, message_trips
from farelane.streaming.batch_reports import BatchReports
from farelane.streaming.tables import IngestMessages
from farelane.streaming.tips import RouteTipMax, RouteTipTotals
from farelane.streaming.topic import InTopicOrder, OrderedTopic
from tests.compare import collect_sorted_rows
from tests.feeding import crash
from tests.made_up import at, create_df, make_message, make_trip

pytestmark = pytest.mark.usefixtures("few_partitions")


def process_message_batch(job, batch_id: int, *messages: dict) -> None:
    job.process(
        job.prepare(create_df(job.folder.spark, list(messages), schema.MESSAGES)),
        batch_id,
    )


def test_buffers_trips_for_lagging_partition_and_recovers_from_crash(
    folder, monkeypatch
):
    job = OrderedTopic(folder, [0, 1])
    process_message_batch(
        job, 0, make_message(2, make_trip(), 1), make_message(6, make_trip(), 1)
    )
    assert job.result().isEmpty()
    # The synthetic malformed payload yields no trip but still advances its partition's offset.
    lagging_messages = make_message(1, make_trip(), 0), make_message(4, "cut,off", 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(BatchMetadataStore, "write", crash)
        process_message_batch(job, 1, *lagging_messages)
    job = OrderedTopic(folder, [0, 1])
    for _ in range(2):
        process_message_batch(job, 1, *lagging_messages)
    assert collect_sorted_rows(job.result(), "seq", "msg_offset") == [(1, 1), (2, 2)]
    with pytest.raises(ValueError, match="out of order"):
        process_message_batch(job, 2, make_message(3, make_trip(), 0))
    with pytest.raises(ValueError, match="not among those named"):
        process_message_batch(job, 2, make_message(9, make_trip(), 2))
    for _ in range(2):
        job.finish()
    assert collect_sorted_rows(job.result(), "seq", "msg_offset") == [
        (1, 1),
        (2, 2),
        (3, 6),
    ]
    with pytest.raises(ValueError, match="finished"):
        process_message_batch(job, 2, make_message(9, make_trip(), 0))


def test_route_totals_on_rate_limited_backlog_with_lagging_partition(
    spark, folder, topic
):
    topic.deliver([make_message(2, make_trip(tip_amount=5.0), 1)])
    os.utime(topic.path / "0.parquet", (0, 0))
    topic.deliver([make_message(1, make_trip(tip_amount=1.0), 0)])
    backlog_df = MessageSource(folder=str(topic.path), batch_size=1).stream(spark)
    with pytest.raises(StreamingQueryException, match="topic order"):
        RouteTipTotals(folder / "direct").catch_up(message_trips(backlog_df))
    totals_df = InTopicOrder(RouteTipTotals(folder / "merged"), [0, 1]).backfill(
        [backlog_df]
    )
    assert collect_sorted_rows(totals_df, "msg_offset", "tips") == [(1, 1), (2, 6)]


def test_late_month_old_file_is_ingested_without_duplicates(folder, topic):
    job = IngestMessages(folder)
    job.catch_up(topic.send(make_trip()))
    topic.deliver([make_message(0, make_trip()), make_message(1, make_trip())])
    os.utime(topic.path / "1.parquet", (time.time() - 30 * 86400,) * 2)
    job.catch_up(topic.stream)
    assert collect_sorted_rows(job.result(), "msg_offset") == [(0,), (1,)]


def test_prints_max_tip_for_every_route(folder, topic, capsys):
    trips = [make_trip(start=(x, 5), tip_amount=float(x)) for x in range(1, 26)]
    RouteTipMax(folder).catch_up(message_trips(topic.send(*trips)))
    assert capsys.readouterr().out.splitlines() == [
        f"Largest tip from 2024-03-01 10:10:00 ({x}_5_157_161,{x}.0)"
        for x in range(25, 0, -1)
    ]


def test_prints_batch_once_after_broker_time_passes_its_end(folder, topic, capsys):
    def send_and_capture_output(
        offset: int, broker_time: str, record: dict
    ) -> list[str]:
        stream_df = topic.deliver(
            [make_message(offset, record, received_at=at(broker_time))]
        )
        BatchReports(folder, n_routes=1).catch_up(message_trips(stream_df))
        return capsys.readouterr().out.splitlines()

    assert (
        send_and_capture_output(0, "12:00", make_trip(end=(301, 5), tip_amount=7.0))
        == []
    )
    assert send_and_capture_output(1, "12:05", make_trip(medallion="B")) == [
        "2024-03-01 12:05:00 route_tips 1 (155_163_301_5,0.0)",
        "2024-03-01 12:05:00 top_routes 1 (155_163_301_5,0.0)",
    ]
    BatchReports(folder, n_routes=1).finish()
    remaining_lines = capsys.readouterr().out.splitlines()
    assert (
        len(remaining_lines) == 1 + 6 + 1
        and "2024-03-01 12:30:00 best_taxi 1 (A,7.0)" in remaining_lines
    )
