"""Base classes for streaming jobs: startup, recovery and exactly-once micro-batch processing."""

from __future__ import annotations

import inspect
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane.files import Folder
from farelane.functions.times import to_interval_string
from farelane.operators.running import MergeableAggregate, max_aggregate, running
from farelane.operators.slicing import min_slice_rows, get_task_count
from farelane.operators.windows import WINDOW_START
from farelane.schema import ARRIVAL_ORDER, EVENT_TIME
from farelane.scratch import materialize_and_measure, temporary_checkpoints
from farelane.session import defaults, stream_settings
from farelane.sinks.console import with_label, print_table
from farelane.sinks.runs import open_run
from farelane.sinks.tables import BatchMetadataStore, LabelledLog, collect_days
from farelane.sources.tables import create_empty_df

MAX_BROADCAST_BATCH = 100_000
_BLOCKS_PER_TASK = 64


@dataclass(frozen=True)
class Batch:
    """A non-empty micro-batch and the aggregate metrics requested by its job."""

    id: int
    rows: DataFrame
    facts: dict[str, Any]

    def keys_in(self, df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
        """Select join keys from `df`, broadcast if the batch is small and deduplicated otherwise.

        Assumes `df` is derived from this batch and has at most a few rows per batch row.
        """
        keys_df = df.select(*keys)
        return (
            F.broadcast(keys_df)
            if self.facts["size"] <= MAX_BROADCAST_BATCH
            else keys_df.distinct()
        )


class Job(ABC):
    """A job that stores its checkpoints, state and output under one folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.echo = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        output: str,
        fresh: bool = False,
        echo: bool = False,
        **settings,
    ) -> Self:
        """Resume the run under `output`, or replace it with a new run if `fresh` is set.

        If `echo` is set, log entries are also printed. Settings cannot be changed on resume.
        """
        job = cls(open_run(Folder(spark, output), fresh), **settings)
        job.echo = echo
        job._keep_settings(cls.default_settings() | settings)
        return job

    @classmethod
    def default_settings(cls) -> dict[str, timedelta | int]:
        """Return the constructor's `timedelta` and `int` defaults, keyed by parameter name."""
        parameters = inspect.signature(cls).parameters.values()
        return {
            p.name: p.default for p in parameters if type(p.default) in (timedelta, int)
        }

    def _keep_settings(self, settings: dict[str, Any]) -> None:
        requested = {name: str(settings[name]) for name in self.default_settings()}
        store = BatchMetadataStore(self.folder / "settings")
        if (saved := store.read()) not in ({}, requested):
            raise ValueError(
                f"This run was begun with {saved}; others need a fresh run."
            )
        if requested and not saved:
            store.write(requested, 0)

    @abstractmethod
    def start(
        self, stream: DataFrame, interval: timedelta | None
    ) -> list[StreamingQuery]:
        """Start processing `stream` at the trigger `interval`, or with `availableNow` if `None`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Safe to read while the job is running."""

    def launch(
        self, spark: SparkSession, writer: DataStreamWriter, interval: timedelta | None
    ) -> StreamingQuery:
        """Start the job's query, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": to_interval_string(interval)}
            if interval
            else {"availableNow": True}
        )
        checkpoint = (self.folder / "checkpoint").path
        with defaults(spark, stream_settings(spark)):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data currently available in `stream`, then stop."""
        await_queries(self.start(stream, None))

    def finish(self) -> None:
        """Signal the end of input so that any buffered data is flushed."""

    def backfill(self, streams: Iterable[DataFrame]) -> DataFrame:
        """Process each replay stream in turn, restarting between them, and return the result."""
        for stream in streams:
            self.catch_up(stream)
        self.finish()
        return self.result()


def await_queries(queries: list[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active = queries
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class MicroBatchJob(Job):
    """A single-query job: `prepare` transforms the stream, and `absorb` writes each batch."""

    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame: ...

    def facts(self) -> dict[str, Column]:
        """Return the aggregate metrics to compute while each batch is materialized."""
        return {}

    @abstractmethod
    def absorb(self, batch: Batch) -> None: ...

    def start(
        self, stream: DataFrame, interval: timedelta | None
    ) -> list[StreamingQuery]:
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return [
            self.launch(
                stream.sparkSession, writer.foreachBatch(self.process), interval
            )
        ]

    def process(self, df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows. Reprocessing a batch is idempotent."""
        with temporary_checkpoints():
            df, metrics = materialize_and_measure(df, size=F.count("*"), **self.facts())
            if metrics["size"]:
                # The streaming session disables adaptive execution, so rebind to the job's session.
                df = create_empty_df(self.folder.spark, df.schema).union(df)
                self.absorb(Batch(batch_id, df, metrics))

    def log(self, table: LabelledLog, df: DataFrame, batch: Batch) -> DataFrame:
        """Append `df` to a log table and return the stored rows without their label."""
        stored = table.append(with_label(df, table.label), batch.id)
        if self.echo:
            print_table(stored)
        return stored.drop("label")


class WindowedJob(MicroBatchJob):
    """A job that aggregates a stream by `window_start`. Each batch contains the updated rows."""

    output_mode = "update"

    def facts(self) -> dict[str, Column]:
        return {"days": collect_days(WINDOW_START)}


class OrderedJob(MicroBatchJob):
    """A job that requires ordered trips and rejects overlapping or out-of-order batches."""

    order = "seq"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._bookmarks = BatchMetadataStore(folder / "state" / "bookmark")

    def position(self) -> Column:
        """Return the expression for a prepared row's position in the input order."""
        return F.col("seq")

    def facts(self) -> dict[str, Column]:
        return {"first_seq": F.min(self.position()), "last_seq": F.max(self.position())}

    @abstractmethod
    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        """Write a batch's results. Numeric values in `state` are persisted for the next batch."""

    def absorb(self, batch: Batch) -> None:
        state = self._bookmarks.read(batch.id)
        if state and batch.facts["first_seq"] <= state["last_seq"]:
            raise ValueError(
                f"Trip {batch.facts['first_seq']} was delivered after trip {state['last_seq']};"
                f" this job needs its input in {self.order} order."
            )
        self.advance(batch, state)
        self._bookmarks.write({**state, "last_seq": batch.facts["last_seq"]}, batch.id)


class ClockedJob(OrderedJob):
    """An ordered job with an event-time clock: the maximum drop-off time seen so far."""

    def facts(self) -> dict[str, Column]:
        return {**super().facts(), "clock": F.max(F.unix_micros(EVENT_TIME))}

    def run_clock(
        self, batch: Batch, state: dict[str, Any]
    ) -> tuple[DataFrame, Column]:
        """Advance the clock. Return the trips with the `clock` after each, and its final value."""
        previous_clock = state.get("clock")
        timestamps = (
            ts for ts in (previous_clock, batch.facts["clock"]) if ts is not None
        )
        state["clock"] = max(timestamps, default=None)
        max_event_time = max_aggregate(
            F.greatest(EVENT_TIME, _timestamp_literal(previous_clock))
        )
        return _with_clock(batch, max_event_time), _timestamp_literal(state["clock"])


def _with_clock(batch: Batch, max_event_time: MergeableAggregate) -> DataFrame:
    """Add the `clock` column, partitioning large batches into blocks of consecutive `seq` values.

    Integer division is far cheaper than the per-trip slice lookup that `running` does in both of
    its passes. `running` still slices any block that is oversized because of skewed `seq` values.
    """
    n_rows = batch.facts["size"]
    if n_rows < 2 * min_slice_rows(batch.rows):
        return running(batch.rows, [], ARRIVAL_ORDER, clock=max_event_time)
    n_blocks = min(
        _BLOCKS_PER_TASK * get_task_count(batch.rows, n_rows), MAX_BROADCAST_BATCH
    )
    block_width = (batch.facts["last_seq"] - batch.facts["first_seq"]) // n_blocks + 1
    trips = batch.rows.withColumn("_block", F.expr(f"seq div {block_width}"))
    preceding = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_maxima = trips.groupBy("_block").agg(F.max(EVENT_TIME).alias("_end"))
    initial_clocks = block_maxima.select(
        "_block", F.max("_end").over(preceding).alias("_opening")
    )
    return (
        running(trips, ["_block"], ARRIVAL_ORDER, clock=max_event_time)
        .join(F.broadcast(initial_clocks), "_block", "left")
        .withColumn("clock", F.greatest("clock", "_opening"))
        .drop("_block", "_opening")
    )


def _timestamp_literal(epoch_micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))
