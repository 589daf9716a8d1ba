"""Streaming jobs that raise alerts on idle taxis."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions.grid import CELL_TYPES
from farelane.functions.times import HOUR, MINUTE, QUARTER_HOUR
from farelane.operators.running import running, total
from farelane.operators.windows import WINDOW_START, aggregate_tumbling_windows
from farelane.plans import idle, supply
from farelane.schema import ARRIVAL_ORDER, EVENT_TIME, MESSAGE_ID, TAXI, TAXI_AND_TIMES
from farelane.scratch import materialize, materialize_and_measure
from farelane.sinks.tables import (
    LabelledLog,
    TextReport,
    UpsertTable,
    collect_days,
    is_in_days,
)
from farelane.streaming.carry import TimeRangeBuffer, KeyedState
from farelane.streaming.job import Batch, ClockedJob, MicroBatchJob, OrderedJob


class IdleMeanAlerts(OrderedJob):
    """Alerts whenever the fleet's cumulative mean idle time exceeds `threshold`."""

    def __init__(self, folder: Folder, threshold: timedelta = QUARTER_HOUR):
        super().__init__(folder)
        self.threshold = threshold
        self.last_trips = KeyedState(
            folder / "state" / "last_trips",
            TAXI,
            f"medallion string, {EVENT_TIME} timestamp",
        )
        self.alerts = LabelledLog(
            folder / "log", "Q3", "seq bigint, mean_idle_time double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return idle.filter_timed_trips(stream).select("seq", *TAXI_AND_TIMES)

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        with_previous = self.last_trips.previous(
            batch.rows, ARRIVAL_ORDER, batch, previous_dropoff=EVENT_TIME
        )
        waits, metrics = materialize_and_measure(
            with_previous.select("seq", idle.gap_ms().alias("idle_ms")).filter(
                idle.is_wait()
            ),
            ms=F.zeroifnull(F.sum("idle_ms")),
            waits=F.count("*"),
        )
        total_ms = state.get("waited_ms", 0)
        n_waits = state.get("n_waits", 0)
        alerts = idle.mean_wait_alerts(
            waits, ARRIVAL_ORDER, self.threshold, total_ms, n_waits
        )
        self.log(self.alerts, alerts, batch)
        state.update(
            waited_ms=total_ms + metrics["ms"], n_waits=n_waits + metrics["waits"]
        )

    def result(self) -> DataFrame:
        return self.alerts.entries()


class FleetIdleLog(OrderedJob):
    """Logs each trip with its taxi's previous trip and the fleet's cumulative mean idle time."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        state_schema = f"medallion string, trip bigint, {EVENT_TIME} timestamp"
        self.last_trips = KeyedState(
            folder / "state" / "last_trips", TAXI, state_schema
        )
        log_schema = "seq bigint, previous_seq bigint, mean_idle_time double"
        self.entries = LabelledLog(folder / "log", "Idle", log_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return idle.filter_timed_trips(stream).selectExpr(
            "seq", "seq AS trip", *TAXI_AND_TIMES
        )

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        with_previous = self.last_trips.previous(
            batch.rows,
            ARRIVAL_ORDER,
            batch,
            previous_seq="trip",
            previous_dropoff=EVENT_TIME,
        )
        gaps = with_previous.select(
            "seq", "previous_seq", idle.gap_ms().alias("idle_ms")
        )
        waits, metrics = materialize_and_measure(
            gaps.withColumn("idle_ms", F.when(idle.is_wait(), F.col("idle_ms"))),
            ms=F.zeroifnull(F.sum("idle_ms")),
            waits=F.count("idle_ms"),
        )
        total_ms = state.get("waited_ms", 0)
        n_waits = state.get("n_waits", 0)
        aggs = {
            "ms": total(F.zeroifnull("idle_ms")),
            "n": total(F.expr("nvl2(idle_ms, 1, 0)")),
        }
        mean = F.try_divide(F.col("ms") + total_ms, F.col("n") + n_waits)
        with_mean = running(waits, [], ARRIVAL_ORDER, **aggs).withColumn(
            "mean_idle_time", mean
        )
        self.log(self.entries, with_mean, batch)
        state.update(
            waited_ms=total_ms + metrics["ms"], n_waits=n_waits + metrics["waits"]
        )

    def result(self) -> DataFrame:
        return self.entries.entries()


class IdleSumAlerts(MicroBatchJob):
    """Alerts every `slide` if the idle gaps in the last `window` sum to at least `threshold`.

    Gaps are computed between all pairs of a taxi's trips less than `window` apart. A late trip is
    paired with both earlier and later stored trips, and only the per-slide totals are updated.
    Since gaps can be negative, an update may retract an alert as well as raise one.
    """

    def __init__(
        self,
        folder: Folder,
        threshold: timedelta = idle.IDLE_SUM_THRESHOLD,
        window: timedelta = HOUR,
        slide: timedelta = MINUTE,
        time: str = EVENT_TIME,
    ):
        super().__init__(folder)
        self.threshold = threshold
        self.window = window
        self.slide = slide
        self.time = time
        self.trips = TimeRangeBuffer(
            folder / "state" / "trips",
            "at timestamp, msg_partition bigint, msg_offset bigint, medallion string,"
            " pickup_datetime timestamp, dropoff_datetime timestamp",
            "at",
            before=window,
            after=window,
        )
        self.slides = UpsertTable(
            folder / "state" / "slides",
            "window_start timestamp, idle_ms decimal(38)",
            WINDOW_START,
        )
        self.alerts = UpsertTable(
            folder / "alerts",
            "window_start timestamp, idle_ms decimal(38), message string",
            WINDOW_START,
        )
        self.report = TextReport(folder / "report")

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_col = F.col(self.time).alias("at")
        return idle.filter_timed_trips(stream).select(
            time_col, *MESSAGE_ID, *TAXI_AND_TIMES
        )

    def facts(self) -> dict[str, Column]:
        """Return aggregates for the affected alert days and the gap days that feed them."""
        return {
            **self.trips.facts(),
            "gap_days": collect_days(
                "at", self.window, 2 * self.window + timedelta(days=1)
            ),
        }

    def absorb(self, batch: Batch) -> None:
        days, window = batch.facts["days"], self.window
        buffered_trips = self.trips.near(batch.rows, TAXI, batch)
        self.trips.add(batch.rows, batch)

        trips = batch.rows.withColumn("is_new", F.lit(True))
        trips = trips.unionByName(buffered_trips.withColumn("is_new", F.lit(False)))
        order_by = ("at", EVENT_TIME, *MESSAGE_ID)
        gaps = idle.add_recent_gap_sums(trips, order_by, window, F.col("is_new"))
        deltas = aggregate_tumbling_windows(
            gaps, "at", self.slide, [], idle_ms=F.sum("idle_ms")
        )
        self.slides.merge(deltas, [WINDOW_START], F.sum, batch.id, days)

        slides = self.slides.read(batch.id + 1, batch.facts["gap_days"])
        alerts = idle.summed_gap_alerts(
            slides, WINDOW_START, window, self.slide, self.threshold
        )
        alerts = self.alerts.replace(
            alerts.filter(is_in_days(WINDOW_START, days)), batch.id, days
        )
        lines = alerts.selectExpr(WINDOW_START, "0 AS position", "message AS value")
        self.report.replace(lines, batch.id, days)

    def result(self) -> DataFrame:
        return self.alerts.read()


class UnrehiredTaxis(ClockedJob):
    """Alerts when a taxi reports no trip from its drop-off cell before the `within` timeout.

    Timeouts use the fleet-wide event-time clock, so they fire even if a taxi never reports again.
    Only unexpired waits are retained in state.
    """

    def __init__(self, folder: Folder, within: timedelta = QUARTER_HOUR):
        super().__init__(folder)
        self.within = within
        self.open_waits = UpsertTable(
            folder / "state" / "open_waits",
            "seq bigint, medallion string, ending_cell_x int, ending_cell_y int,"
            " deadline timestamp",
        )
        self.alerts = LabelledLog(
            folder / "log",
            "Not rehired",
            f"seq bigint, medallion string, {CELL_TYPES}, deadline timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return supply.rehire_waits(stream, self.within)

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        arrivals, clock = self.run_clock(batch, state)
        waits = materialize(arrivals).unionByName(
            self.open_waits.read(batch.id), allowMissingColumns=True
        )
        # Once the clock passes a wait's deadline, no trip can match it, regardless of event time.
        reported_at = F.greatest(EVENT_TIME, F.col("clock") - timedelta.resolution)
        waits = supply.filter_unmatched_waits(waits, ARRIVAL_ORDER, reported_at)
        waits = materialize(waits.select(self.open_waits.schema.names))
        self.log(self.alerts, supply.select_overdue_alerts(waits, clock), batch)
        self.open_waits.replace(waits.filter(F.col("deadline") >= clock), batch.id)

    def result(self) -> DataFrame:
        return self.alerts.entries()
