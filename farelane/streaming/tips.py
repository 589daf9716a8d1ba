"""Streaming jobs that aggregate and rank tips."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions import text
from farelane.functions.grid import (
    ROUTE_COLUMNS,
    ROUTE_TYPES,
    START_CELL_COLUMNS,
    START_CELL_TYPES,
)
from farelane.functions.money import TOTAL_CENTS_TYPE
from farelane.functions.times import DAY, FIVE_MINUTES, HALF_HOUR
from farelane.operators.ranking import RANK, descending_key, global_top_k
from farelane.operators.running import max_aggregate, total
from farelane.operators.windows import WINDOW_START
from farelane.plans import tips
from farelane.plans.exports import with_footers
from farelane.schema import ARRIVAL_ORDER, EVENT_TIME, MESSAGE_ORDER
from farelane.scratch import materialize_and_measure
from farelane.sinks.console import print_lines
from farelane.sinks.tables import (
    ChangeLog,
    LabelledLog,
    TextLog,
    TextReport,
    UpsertTable,
    collect_days,
)
from farelane.sources.messages import topic_position
from farelane.streaming.carry import KeyedState
from farelane.streaming.job import Batch, MicroBatchJob, OrderedJob, WindowedJob

_TAXI_WINDOW = [WINDOW_START, "medallion"]
_TAXI_TIPS = f"window_start timestamp, medallion string, tip_cents {TOTAL_CENTS_TYPE}"


class _WindowedTipLeader(WindowedJob):
    """Maintains tip totals per taxi and window, and each window's winner (the top-tipped taxi).

    The current winner only needs to be compared with the updated totals. A window's other totals
    are reread only when a refund has lowered the winner's own total.
    """

    def __init__(self, folder: Folder, window: timedelta, time: str):
        super().__init__(folder)
        self.window, self.time = window, time
        self.totals = ChangeLog(
            folder / "totals", _TAXI_TIPS, _TAXI_WINDOW, WINDOW_START
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return tips.taxi_tip_cents(stream, self.window, time=self.time)

    def contest(self, previous_winners: DataFrame, batch: Batch) -> DataFrame:
        """Store the updated totals and return the winners that replace `previous_winners`."""
        self.totals.record(batch.rows, batch.id)
        updates = batch.rows.withColumnRenamed("tip_cents", "now")
        stale_windows, metrics = materialize_and_measure(
            previous_winners.join(updates, _TAXI_WINDOW)
            .filter("now < tip_cents")
            .select(WINDOW_START),
            days=collect_days(WINDOW_START),
        )
        window_keys = batch.keys_in(stale_windows, [WINDOW_START])
        reloaded_totals = self.totals.look_up(
            window_keys, batch.id + 1, metrics["days"]
        )
        retained_winners = previous_winners.join(stale_windows, WINDOW_START, "anti")
        return tips.winners(retained_winners.union(batch.rows).union(reloaded_totals))


class DailyTips(_WindowedTipLeader):
    """Maintains daily tip totals per taxi, and logs the highest so far after every batch."""

    def __init__(self, folder: Folder):
        super().__init__(folder, DAY, EVENT_TIME)
        self.day_winners = UpsertTable(folder / "state" / "day_winners", _TAXI_TIPS)
        self.best = LabelledLog(
            folder / "log",
            "Q5",
            "window_start timestamp, medallion string, tips double",
        )

    def absorb(self, batch: Batch) -> None:
        winners = self.contest(self.day_winners.read(batch.id), batch)
        top_taxi_day = self._best_of(self.day_winners.replace(winners, batch.id))
        self.log(self.best, tips.convert_tips_to_dollars(top_taxi_day), batch)

    @staticmethod
    def _best_of(winners: DataFrame) -> DataFrame:
        return global_top_k(
            winners, [descending_key("tip_cents"), "medallion", WINDOW_START], 1
        ).drop(RANK)

    def result(self) -> DataFrame:
        taxi_day = F.struct(*_TAXI_WINDOW)
        top_taxi_day = self._best_of(self.day_winners.read()).select(taxi_day).scalar()
        totals = tips.convert_tips_to_dollars(self.totals.latest())
        return totals.withColumn("is_best", taxi_day.eqNullSafe(top_taxi_day))


class BestTippedTaxi(_WindowedTipLeader):
    """Maintains the taxi with the highest tip total per window, as a table and a text report."""

    def __init__(
        self, folder: Folder, window: timedelta = HALF_HOUR, time: str = EVENT_TIME
    ):
        super().__init__(folder, window, time)
        self.winners = UpsertTable(folder / "winners", _TAXI_TIPS, WINDOW_START)
        self.report = TextReport(folder / "report")

    def absorb(self, batch: Batch) -> None:
        days = batch.facts["days"]
        winners = self.contest(self.winners.read(batch.id, days), batch)
        winners = self.winners.replace(winners, batch.id, days)
        entries = tips.report_entries(
            tips.convert_tips_to_dollars(winners), self.window
        )
        self.report.replace(with_footers(entries, text.TAXI_FOOTER), batch.id, days)

    def result(self) -> DataFrame:
        return tips.convert_tips_to_dollars(self.winners.read())


class CellTipRecords(OrderedJob):
    """Logs the running maximum tip for each incoming trip's pickup cell."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = f"{START_CELL_TYPES}, max_tip double"
        self.records = KeyedState(
            folder / "state" / "records", START_CELL_COLUMNS, schema
        )
        self.updates = LabelledLog(folder / "log", "Q6", f"seq bigint, {schema}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return tips.select_cell_tips(stream, ARRIVAL_ORDER)

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        max_tip = max_aggregate("tip_amount")
        running_maxima = self.records.running(
            batch.rows, ARRIVAL_ORDER, batch, max_tip=max_tip
        )
        self.log(self.updates, running_maxima, batch)

    def result(self) -> DataFrame:
        return self.updates.entries()


class RouteTipTotals(OrderedJob):
    """Reports the route's running tip total for each trip message."""

    order = "topic"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.totals = KeyedState(
            folder / "state" / "totals",
            ROUTE_COLUMNS,
            f"{ROUTE_TYPES}, tip_cents {TOTAL_CENTS_TYPE}",
        )
        self.updates = LabelledLog(
            folder / "log",
            "Q6",
            f"msg_partition bigint, msg_offset bigint, {ROUTE_TYPES}, tips double",
        )
        self.report = TextLog(folder / "report")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return tips.route_tips(stream, MESSAGE_ORDER)

    def position(self) -> Column:
        return topic_position()

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        tip_sum = total("tip_cents")
        totals = self.totals.running(
            batch.rows, MESSAGE_ORDER, batch, tip_cents=tip_sum
        )
        updates = self.log(self.updates, tips.convert_tips_to_dollars(totals), batch)
        line = text.format_result_line(text.format_route_label(), "tips")
        self.report.append(updates.select(line.alias("value")), batch.id)

    def result(self) -> DataFrame:
        return self.updates.entries()


class RouteTipMax(WindowedJob):
    """Maintains the maximum tip per route and window, and prints each updated result."""

    def __init__(self, folder: Folder, window: timedelta = FIVE_MINUTES):
        super().__init__(folder)
        self.window = window
        self.maxima = ChangeLog(
            folder / "maxima",
            "window_start timestamp, route_key string, max_tip double",
            [WINDOW_START, "route_key"],
            WINDOW_START,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return tips.route_tip_max(stream, self.window)

    def absorb(self, batch: Batch) -> None:
        self.maxima.record(batch.rows, batch.id)
        updates = batch.rows.orderBy(
            WINDOW_START, descending_key("max_tip"), "route_key"
        )
        line = text.format_result_line("route_key", "max_tip")
        print_lines(
            updates, F.concat_ws(" ", F.lit("Largest tip from"), WINDOW_START, line)
        )

    def result(self) -> DataFrame:
        return self.maxima.latest()


class TipHallOfFame(MicroBatchJob):
    """Maintains the all-time maximum tip per route, and ranks all routes by it."""

    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = "route_key string, max_tip double"
        self.records = ChangeLog(folder / "records", schema, ["route_key"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return tips.route_records(stream)

    def absorb(self, batch: Batch) -> None:
        self.records.record(batch.rows, batch.id)

    def result(self) -> DataFrame:
        return tips.rank_max_tips(self.records.latest())
