"""Tests for CSV line and message sources. All malformed records are synthetic."""

import json
import math
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from farelane import schema
from farelane.sources import lines, messages
from farelane.sources.messages import MessageSource
from tests.compare import collect_column, collect_sorted_rows
from tests.made_up import (
    at,
    create_df,
    to_csv_line,
    create_lines_df,
    make_message,
    make_trip,
    create_trips_df,
)

VALID_LINE = to_csv_line(make_trip())


def test_parses_valid_line_and_preserves_text_fields(spark):
    record = make_trip(medallion=' "é" ', hack_license="", tip_amount=-0.25)
    parsed_df = lines.parse_trips(
        create_lines_df(spark, a=[to_csv_line(record), ""]), "raw_line"
    )
    assert collect_sorted_rows(parsed_df, *schema.RECORD_FIELDS) == [
        tuple(record.values())
    ]


def test_parse_errors_report_first_invalid_field(spark):
    bad_times = [
        "2013-01-32 00:00:00",
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01",
        "",
    ]
    bad_numbers = [
        "",
        "abc",
        "1e3",
        "+1",
        "1.",
        ".5",
        " 1",
        "1\n",
        "١٢",
        "NaN",
        "Infinity",
        "1d",
    ]
    expected = {
        VALID_LINE: (None, 17, None),
        VALID_LINE + ",": ("field_count", 18, None),
        VALID_LINE.rpartition(",")[0]: ("field_count", 16, None),
        "  ": ("field_count", 1, None),
        to_csv_line(make_trip(), pickup_datetime="x", fare_amount="x"): (
            "bad_time",
            17,
            3,
        ),
        **{
            to_csv_line(make_trip(), dropoff_datetime=text): ("bad_time", 17, 4)
            for text in bad_times
        },
        **{
            to_csv_line(make_trip(), total_amount=text): ("bad_number", 17, 17)
            for text in bad_numbers
        },
    }
    decoded_df = lines.decode_lines(
        create_lines_df(spark, a=list(expected)), "raw_line"
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(decoded_df, "raw_line", *lines.ERROR_COLUMNS)
    } == expected


def test_whole_seconds_requires_32_bit_integer(spark):
    durations = ["600", "-2147483648", "600.5", "600.0", "2147483648"]
    lines_df = create_lines_df(
        spark,
        a=[to_csv_line(make_trip(), trip_time_in_secs=text) for text in durations],
    )
    assert lines.parse_trips(lines_df, "raw_line").count() == 5
    whole_seconds_df = lines.parse_trips(lines_df, "raw_line", whole_seconds=True)
    assert collect_sorted_rows(whole_seconds_df, "line_id") == [(1,), (2,)]


def test_fail_mode_error_includes_malformed_line(spark):
    with pytest.raises(PySparkException, match="field_count.*cut,off"):
        lines.parse_trips(
            create_lines_df(spark, a=[VALID_LINE, "cut,off"]), "raw_line", fail=True
        ).count()


def test_encoded_lines_round_trip(spark):
    edge_case_trip = make_trip(
        at("10:10") + timedelta(milliseconds=999),
        hack_license="",
        trip_time_in_secs=-0.4,
        trip_distance=0.0000005,
        fare_amount=-0.0000004,
        surcharge=1e40,
        tip_amount=-2.0000005,
    )
    unserializable_trips = [
        make_trip(medallion="a,b"),
        make_trip(mta_tax=None),
        make_trip(tolls_amount=math.nan),
    ]
    trips_df = create_trips_df(
        spark,
        [edge_case_trip, make_trip(trip_time_in_secs=600.5), *unserializable_trips],
    )
    encoded_df = trips_df.filter(lines.is_serializable()).select(
        "seq", lines.encode_trip_line().alias("line")
    )
    first_fields, second_fields = (
        line.split(",") for line in collect_column(encoded_df, "line")
    )
    assert first_fields[:6] == [
        "A",
        "",
        "2024-03-01 10:00:00",
        "2024-03-01 10:10:00",
        "0",
        "0.000001",
    ]
    assert first_fields[11:15] == [
        "0.000000",
        "1" + "0" * 40 + ".000000",
        "0.500000",
        "-2.000001",
    ]
    assert second_fields[4] == "601"
    reencoded_df = lines.parse_trips(encoded_df, "line").select(
        "seq", lines.encode_trip_line()
    )
    assert collect_sorted_rows(reencoded_df) == collect_sorted_rows(encoded_df)


def test_non_utf8_payloads_are_flagged_as_bad_encoding(spark):
    payloads = [VALID_LINE, b"\xc3" + VALID_LINE.encode(), "a,b", None, b""]
    messages_df = create_df(
        spark, [make_message(*args) for args in enumerate(payloads)], schema.MESSAGES
    )
    reasons = collect_column(
        messages.decode_messages(messages_df), "reason", by="msg_offset"
    )
    assert reasons == [None, "bad_encoding", "field_count"]


def test_kafka_options_subscribe_to_topic_or_assign_partitions():
    subscribe_options = MessageSource("broker:9092", "trips").kafka_options()
    assert (
        subscribe_options["kafka.bootstrap.servers"] == "broker:9092"
        and subscribe_options["subscribe"] == "trips"
    )
    assign_options = MessageSource("broker:9092", "trips", [0, 2]).kafka_options()
    assert (
        json.loads(assign_options["assign"]) == {"trips": [0, 2]}
        and "subscribe" not in assign_options
    )


@pytest.mark.parametrize(
    "settings", [{}, {"brokers": "b"}, {"brokers": "b", "topic": "t", "folder": "f"}]
)
def test_source_requires_either_topic_or_folder(settings):
    with pytest.raises(ValueError, match="either"):
        MessageSource(**settings)


def test_parses_kafka_records_into_deduplicated_trips(spark):
    record = (b"A", VALID_LINE.encode(), "trips", 3, 41, datetime(2024, 3, 1), 0)
    kafka_df = spark.createDataFrame(
        [record, record],
        "key binary, value binary, topic string, partition int, offset bigint,"
        " timestamp timestamp, timestampType int",
    )
    assert messages.from_kafka(kafka_df).schema == schema.MESSAGES
    trips_df = messages.message_trips(messages.from_kafka(kafka_df))
    assert collect_sorted_rows(
        trips_df, "msg_partition", "msg_offset", "tip_amount"
    ) == [(3, 41, 2.0)]
