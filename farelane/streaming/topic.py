"""Merge all partitions of a topic into one ordered trip stream for order-dependent jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.files import Folder
from farelane.operators.running import count, running
from farelane.schema import MESSAGE_ORDER, RECORD, RECORD_FIELDS
from farelane.scratch import materialize_and_measure, temporary_checkpoints
from farelane.sinks.tables import AppendTable, BatchMetadataStore
from farelane.sources.messages import (
    deduplicate_messages,
    sound_messages,
    topic_position,
)
from farelane.streaming.job import Batch, Job, MicroBatchJob, await_queries

_BEGINNING, _END = [-(2**63)] * 3, [2**63 - 1] * 3


class OrderedTopic(MicroBatchJob):
    """Merges a topic's partitions into one persisted trip stream, numbered from 1 in topic order.

    Each partition delivers in topic order but may lag arbitrarily. Trips are therefore written
    once to a buffer and held until all `partitions` have reached their position, or until `finish`
    is called. The job fails if a message is out of order within its partition, comes from an
    unlisted partition, or arrives after `finish`.
    """

    def __init__(self, folder: Folder, partitions: Sequence[int] = ()):
        super().__init__(folder)
        self.partitions = [str(partition) for partition in partitions]
        trip_schema = f"received_at timestamp, msg_partition bigint, msg_offset bigint, {RECORD.toDDL()}"
        self.trips = AppendTable(folder / "trips", f"seq bigint, {trip_schema}")
        self._arrived = AppendTable(folder / "state" / "arrived", trip_schema)
        self._bookmarks = BatchMetadataStore(folder / "state" / "bookmark")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(stream.drop("msg_key"))

    def absorb(self, batch: Batch) -> None:
        state = self._bookmarks.read(batch.id + 1)
        if state.get("released") == _END:
            raise ValueError(
                "Messages came after the topic was finished; start a fresh run."
            )
        if state.get("batch") == batch.id:
            return
        state = {
            "reached": {},
            "waiting": {},
            "released": _BEGINNING,
            "n_trips": 0,
        } | state
        position_ranges = self._spans(batch, state["reached"])
        self._arrived.add(sound_messages(batch.rows), batch.id)
        state["reached"] |= {
            partition: last for partition, (_, last) in position_ranges.items()
        }
        first_positions, last_positions = zip(*position_ranges.values())
        state["waiting"][str(batch.id)] = min(first_positions), max(last_positions)
        watermark = min(
            state["reached"].get(partition, _BEGINNING) for partition in self.partitions
        )
        self._release(state, watermark, batch.id)

    def finish(self) -> None:
        state = self._bookmarks.read()
        if state and state["released"] != _END:
            with temporary_checkpoints():
                self._release(state, _END, state["batch"] + 1)

    def result(self) -> DataFrame:
        return self.trips.read().select("seq", *MESSAGE_ORDER, *RECORD_FIELDS)

    def _spans(
        self, batch: Batch, latest_positions: dict[str, list[int]]
    ) -> dict[str, list[list[int]]]:
        """Validate and return each partition's first and last position in the batch."""
        bound_exprs = F.min(topic_position()), F.max(topic_position())
        bound_rows = (
            batch.rows.groupBy("msg_partition")
            .agg(*bound_exprs)
            .take(len(self.partitions) + 1)
        )
        position_ranges = {str(partition): bounds for partition, *bounds in bound_rows}
        for partition, (first, _) in position_ranges.items():
            if partition not in self.partitions:
                raise ValueError(f"Partition {partition} is not among those named.")
            if first <= latest_positions.get(partition, _BEGINNING):
                raise ValueError(
                    f"Partition {partition} delivered offset {first[2]} out of order."
                )
        return position_ranges

    def _release(
        self, state: dict[str, Any], watermark: list[int], batch_id: int
    ) -> None:
        """Number and append buffered trips up to the watermark, reading only the relevant batches."""
        pending_batches = state["waiting"]
        ready_batch_ids = [
            int(pending_id)
            for pending_id, (first, _) in pending_batches.items()
            if first <= watermark
        ]
        if ready_batch_ids and watermark > state["released"]:
            is_ready = (topic_position() > _position_literal(state["released"])) & (
                topic_position() <= _position_literal(watermark)
            )
            trips = self._arrived.read_batches(ready_batch_ids).filter(is_ready)
            trips, metrics = materialize_and_measure(trips, size=F.count("*"))
            numbered_trips = running(trips, [], MESSAGE_ORDER, nth=count())
            self.trips.add(
                numbered_trips.withColumn("seq", F.col("nth") + state["n_trips"]),
                batch_id,
            )
            state["n_trips"] += metrics["size"]
        state["waiting"] = {
            pending_id: bounds
            for pending_id, bounds in pending_batches.items()
            if bounds[1] > watermark
        }
        self._bookmarks.write(
            state | {"released": watermark, "batch": batch_id}, batch_id
        )


class InTopicOrder(Job):
    """Runs a trip job on messages ordered by an `OrderedTopic` stored in the job's folder."""

    def __init__(self, job: Job, partitions: Sequence[int]):
        super().__init__(job.folder)
        self.job = job
        self.topic = OrderedTopic(job.folder / "topic", partitions)

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None
    ) -> list[StreamingQuery]:
        queries = self.topic.start(stream, trigger_interval)
        if trigger_interval is None:
            await_queries(queries)
        return queries + self.job.start(self.topic.trips.stream(), trigger_interval)

    def finish(self) -> None:
        self.topic.finish()
        self.job.catch_up(self.topic.trips.stream())
        self.job.finish()

    def result(self) -> DataFrame:
        return self.job.result()


def _position_literal(position: list[int]) -> Column:
    return F.lit(position).cast("array<bigint>")
