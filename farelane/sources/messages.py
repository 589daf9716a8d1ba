"""Source for the trip topic, where each broker message holds one CSV line."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.windows import with_watermark
from farelane.schema import (
    EVENT_TIME,
    MESSAGE_ID,
    MESSAGE_ORDER,
    MESSAGES,
    RECORD_FIELDS,
)
from farelane.session import use_utc
from farelane.sources.lines import decode_lines, is_valid_record
from farelane.sources.tables import stream_folder

RETENTION_SETTING = "spark.farelane.topicRetention"
KAFKA_RETENTION = "7 days"
_MESSAGES_PER_BATCH = 10_000_000


@dataclass(frozen=True)
class MessageSource:
    """A Kafka topic, optionally limited to some `partitions`, or a `folder` of message files.

    `batch_size` caps each micro-batch: in messages for a topic, or in files for a folder.
    """

    brokers: str | None = None
    topic: str | None = None
    partitions: Sequence[int] | None = None
    folder: str | None = None
    batch_size: int | None = None

    def __post_init__(self) -> None:
        if bool(self.folder) == bool(self.brokers) or bool(self.brokers) != bool(
            self.topic
        ):
            raise ValueError(
                "Give either brokers and a topic, or a folder of messages."
            )

    def kafka_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.batch_size or _MESSAGES_PER_BATCH),
        }
        if self.partitions:
            return {
                **options,
                "assign": json.dumps({self.topic: list(self.partitions)}),
            }
        return {**options, "subscribe": self.topic}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the message stream. A topic requires Spark's Kafka connector on the classpath."""
        if self.brokers:
            use_utc(spark)
            return from_kafka(
                spark.readStream.load(format="kafka", **self.kafka_options())
            )
        messages = stream_folder(spark, self.folder, MESSAGES, self.batch_size)
        if self.partitions:
            return messages.filter(F.col("msg_partition").isin(*self.partitions))
        return messages


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "CAST(partition AS BIGINT) AS msg_partition",
        "timestamp AS received_at",
        "CAST(key AS STRING) AS msg_key",
        "value AS payload",
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, which are identical to the original in every column.

    Streaming state is unbounded by default, since a folder can receive a duplicate at any time.
    A broker cannot redeliver expired messages, so `RETENTION_SETTING` can bound the state to the
    topic's retention. The watermark uses read time, so no message is ever dropped as late.
    """
    retention = messages.sparkSession.conf.get(RETENTION_SETTING, None)
    if not messages.isStreaming or not retention:
        return messages.dropDuplicates(list(MESSAGE_ID))
    return (
        messages.withColumn("_read_at", F.current_timestamp())
        .withWatermark("_read_at", retention)
        .dropDuplicatesWithinWatermark(list(MESSAGE_ID))
        .drop("_read_at")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse payloads with `decode_lines`, setting `reason` to `bad_encoding` for invalid UTF-8."""
    lines = messages.withColumn("_line", F.col("payload").cast("string"))
    reason = F.expr("IF(is_valid_utf8(_line), reason, 'bad_encoding')")
    return decode_lines(lines, "_line").withColumn("reason", reason).drop("_line")


def sound_messages(messages: DataFrame) -> DataFrame:
    """Return each valid message's trip and `MESSAGE_ORDER` columns, without deduplicating."""
    return (
        decode_messages(messages)
        .filter(is_valid_record())
        .select(*MESSAGE_ORDER, *RECORD_FIELDS)
    )


def message_trips(
    messages: DataFrame, max_lateness: timedelta | None = None
) -> DataFrame:
    """Return the trips from valid messages, deduplicated by message ID.

    Late trips are kept by default. On a stream, `max_lateness` sets a watermark that drops trips
    arriving later than that and lets windowed reports evict the state of closed windows.
    """
    trips = sound_messages(messages)
    if max_lateness is None:
        return deduplicate_messages(trips)
    watermarked = with_watermark(trips, EVENT_TIME, max_lateness)
    return watermarked.dropDuplicates([*MESSAGE_ID, EVENT_TIME])


def topic_position() -> Column:
    """Return a message's sort key in topic order, as an array of three integers."""
    return F.array(F.unix_micros("received_at"), *MESSAGE_ID)
