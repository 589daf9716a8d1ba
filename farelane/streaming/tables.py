"""Streaming jobs that maintain the trip and taxi tables."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelane.files import Folder
from farelane.functions.money import to_cents, to_dollars
from farelane.functions.numbers import all_not_null
from farelane.functions.times import millis_between
from farelane.schema import (
    EVENT_ORDER,
    EVENT_TIME,
    MESSAGE_ID,
    RECORD,
    RECORD_FIELDS,
    TRIPS,
)
from farelane.scratch import materialize
from farelane.sinks.tables import AppendTable, ChangeLog
from farelane.sources.lines import is_valid_record, parse_trips
from farelane.sources.messages import decode_messages, deduplicate_messages
from farelane.sources.tables import create_empty_df, stream_folder
from farelane.streaming.job import Batch, ClockedJob, Job, MicroBatchJob

INGESTED_AT = "ingested_at"

_ERROR_TYPES = "payload binary, reason string, bad_field int"


class IngestMessages(Job):
    """Ingests deduplicated trip messages and quarantines invalid ones with their raw payload.

    Null and empty messages are dropped. Each trip is stamped with its batch's processing time.
    Trips and quarantine are two partitions of one Spark file sink, so they are written in one pass,
    and readers use its commit log instead of listing directories.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._messages = folder / "messages"
        metadata_schema = (
            "msg_partition bigint, msg_offset bigint, received_at timestamp"
        )
        self._trip = StructType.fromDDL(
            f"{metadata_schema}, {INGESTED_AT} timestamp, {RECORD.toDDL()}"
        )
        self._schema = StructType.fromDDL(f"{self._trip.toDDL()}, {_ERROR_TYPES}")

    def start(
        self, stream: DataFrame, interval: timedelta | None
    ) -> list[StreamingQuery]:
        decoded = decode_messages(deduplicate_messages(stream.drop("msg_key")))
        invalid_payload = F.when(~is_valid_record(), F.col("payload"))
        df = decoded.withColumns(
            {"payload": invalid_payload, INGESTED_AT: F.current_timestamp()}
        )
        table = (
            F.when(is_valid_record(), "trips").otherwise("quarantine").alias("table")
        )
        writer = df.select(*self._schema.names, table).writeStream.partitionBy("table")
        writer = writer.format("parquet").option("path", self._messages.path)
        return [self.launch(stream.sparkSession, writer, interval)]

    def trips(self) -> DataFrame:
        """Return the ingested trips as a stream for downstream jobs."""
        messages = stream_folder(self.folder.spark, self._messages.path, self._schema)
        return messages.filter(is_valid_record()).select(self._trip.names)

    def quarantine(self) -> DataFrame:
        return (
            self._stored().filter(~is_valid_record()).drop(INGESTED_AT, *RECORD_FIELDS)
        )

    def result(self) -> DataFrame:
        return (
            self._stored().filter(is_valid_record()).select(*MESSAGE_ID, *RECORD_FIELDS)
        )

    def _stored(self) -> DataFrame:
        if not self._messages.exists():
            return create_empty_df(self.folder.spark, self._schema)
        return self._messages.read(self._schema)


class LateTrips(ClockedJob):
    """Splits trips using a watermark that advances per trip, unlike Spark's per-batch watermark.

    A trip is late if it ended more than `delay` before some trip that arrived earlier. Late trips
    and trips without a drop-off time go to a side table for repair, all others to the main table.
    """

    def __init__(self, folder: Folder, delay: timedelta = timedelta(0)):
        super().__init__(folder)
        self.delay = delay
        self.on_time = AppendTable(folder / "on_time", TRIPS)
        self.set_aside = AppendTable(
            folder / "set_aside", f"{TRIPS.toDDL()}, watermark timestamp"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        trips, _ = self.run_clock(batch, state)
        trips = materialize(trips.withColumn("watermark", F.col("clock") - self.delay))
        is_on_time = (F.col(EVENT_TIME) >= F.col("watermark")).eqNullSafe(True)
        self.on_time.append(trips.filter(is_on_time), batch.id)
        self.set_aside.append(trips.filter(~is_on_time), batch.id)

    def result(self) -> DataFrame:
        late_trips = self.set_aside.read().filter(all_not_null(EVENT_TIME))
        late_by_ms = millis_between(EVENT_TIME, "watermark").alias("late_by_ms")
        return late_trips.select("seq", EVENT_TIME, "watermark", late_by_ms)


class TaxiState(MicroBatchJob):
    """Maintains each taxi's latest drop-off, trip count and total tips.

    A late-arriving trip never overwrites a more recent drop-off.
    """

    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.taxis = ChangeLog(
            folder / "taxis",
            "medallion string, last_seq bigint, last_dropoff timestamp, last_longitude double,"
            " last_latitude double, n_trips bigint, tips double",
            ["medallion"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        dropoff = F.struct(*EVENT_ORDER, "dropoff_longitude", "dropoff_latitude")
        return (
            stream.filter(all_not_null("medallion", EVENT_TIME))
            .groupBy("medallion")
            .agg(
                F.max(dropoff).alias("last"),
                F.count("*").alias("n_trips"),
                F.zeroifnull(F.sum(to_cents("tip_amount"))).alias("tip_cents"),
            )
            .select(
                "medallion",
                F.col("last.seq").alias("last_seq"),
                F.col("last.dropoff_datetime").alias("last_dropoff"),
                F.col("last.dropoff_longitude").alias("last_longitude"),
                F.col("last.dropoff_latitude").alias("last_latitude"),
                "n_trips",
                to_dollars("tip_cents").alias("tips"),
            )
        )

    def absorb(self, batch: Batch) -> None:
        self.taxis.record(batch.rows, batch.id)

    def result(self) -> DataFrame:
        return self.taxis.latest()


class ArchiveTotals(MicroBatchJob):
    """Maintains daily totals per taxi from a stream of archive lines arriving in any order."""

    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.totals = ChangeLog(
            folder / "totals",
            "day date, medallion string, n_trips bigint, fares double, tips double",
            ["day", "medallion"],
            "day",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_trips(stream.select("raw_line"), "raw_line")
            .groupBy(F.to_date(EVENT_TIME).alias("day"), "medallion")
            .agg(
                F.count("*").alias("n_trips"),
                F.zeroifnull(F.sum(to_cents("fare_amount"))).alias("fares"),
                F.zeroifnull(F.sum(to_cents("tip_amount"))).alias("tips"),
            )
            .withColumns({"fares": to_dollars("fares"), "tips": to_dollars("tips")})
        )

    def absorb(self, batch: Batch) -> None:
        self.totals.record(batch.rows, batch.id)

    def result(self) -> DataFrame:
        return self.totals.latest()
