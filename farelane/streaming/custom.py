"""Streaming jobs that run user-supplied functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.files import Folder
from farelane.operators.windows import WINDOW_START
from farelane.plans.custom import KEY, TIPS_BY_WAIT, CustomReport
from farelane.plans.quality import unsummable_amounts
from farelane.plans.tips import route_records
from farelane.schema import ARRIVAL_ORDER, TAXI
from farelane.scratch import materialize, materialize_and_measure
from farelane.sinks.tables import AppendTable, ChangeLog, LabelledLog, collect_days
from farelane.streaming.carry import KeyedState
from farelane.streaming.job import Batch, MicroBatchJob, OrderedJob


class CustomJob(OrderedJob):
    """Runs a `CustomReport`, matching each taxi's trips in arrival order.

    A batch upserts the reduced rows for its own keys, and reruns the pick step only for the
    windows it affects.
    """

    def __init__(self, folder: Folder, report: CustomReport = TIPS_BY_WAIT):
        super().__init__(folder)
        self.report = report
        self.last_trips = KeyedState(
            folder / "state" / "last_trips",
            TAXI,
            f"medallion string, trip struct<{report.shaped_schema}>",
        )
        matched_schema = StructType.fromDDL(report.matched_schema)
        value_schema = StructType([matched_schema[name] for name in report.values])
        window_ddl = f"{WINDOW_START} timestamp"
        reduced_ddl = f"{KEY} string, {value_schema.toDDL()}"
        picked_ddl = report.picked_schema or reduced_ddl
        self.reduced = ChangeLog(
            folder / "reduced",
            f"{window_ddl}, {reduced_ddl}",
            [WINDOW_START, KEY],
            WINDOW_START,
        )
        self.picked = AppendTable(
            folder / "report",
            f"{window_ddl}, {picked_ddl}, changed_in bigint",
            WINDOW_START,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.report.shaped(stream)

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        paired = self.last_trips.previous(
            batch.rows, ARRIVAL_ORDER, batch, previous_trip="trip"
        )
        keyed = self.report.keyed(paired)
        new_rows, metrics = materialize_and_measure(
            keyed, days=collect_days(WINDOW_START)
        )
        windows = batch.keys_in(new_rows, [WINDOW_START])
        stored = self.reduced.look_up(windows, batch.id, metrics["days"])
        reduced = materialize(self.report.reduced(stored.unionByName(new_rows)))
        # Wrapping the key in a struct makes the join null-safe.
        join_key = F.struct(WINDOW_START, KEY).alias("_own")
        changed = reduced.select("*", join_key).join(
            batch.keys_in(new_rows, [join_key]), "_own", "semi"
        )
        self.reduced.record(changed, batch.id)
        picked = self.report.picked(reduced)
        self.picked.add(picked.withColumn("changed_in", F.lit(batch.id)), batch.id)

    def result(self) -> DataFrame:
        """Return each window's picked rows, if any, from the latest batch that updated it."""
        last_batch_id = F.max("changed_in").alias("changed_in")
        latest = self.reduced.read().groupBy(WINDOW_START).agg(last_batch_id)
        return (
            self.picked.read().join(latest, latest.columns, "semi").drop("changed_in")
        )


class PerBatchJob(MicroBatchJob):
    """Applies a stateless transform to each micro-batch and logs the output.

    `transform` can be any report in `plans`; `schema` is its output schema. The trigger interval
    acts as the window, so the result depends on the micro-batch boundaries.
    """

    def __init__(
        self,
        folder: Folder,
        transform: Callable[[DataFrame], DataFrame],
        schema: str,
        label: str,
    ):
        super().__init__(folder)
        self.transform = transform
        self.results = LabelledLog(folder / "log", label, f"batch_id bigint, {schema}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def absorb(self, batch: Batch) -> None:
        transformed = batch.rows.transform(self.transform)
        self.log(
            self.results, transformed.withColumn("batch_id", F.lit(batch.id)), batch
        )

    def result(self) -> DataFrame:
        return self.results.entries()


class BatchRouteTips(PerBatchJob):
    """Logs the largest tip on each route within each micro-batch."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder, route_records, "route_key string, max_tip double", "Q6"
        )


class UnsummableAmounts(PerBatchJob):
    """Logs the trips whose fare or tip is excluded from totals, with the reason."""

    def __init__(self, folder: Folder):
        trip_ddl = "medallion string, dropoff_datetime timestamp, fare_amount double, tip_amount double"
        super().__init__(
            folder, unsummable_amounts, f"{trip_ddl}, reason string", "Set aside"
        )
