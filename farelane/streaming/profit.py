"""Streaming jobs that compute revenue and profitability per 250 m cell."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions.grid import CELL_COLUMNS, CELL_TYPES
from farelane.functions.money import TOTAL_CENTS_TYPE, to_dollars
from farelane.functions.times import DAY, HALF_HOUR, QUARTER_HOUR
from farelane.operators.windows import WINDOW_START, aggregate_tumbling_windows
from farelane.plans import profit
from farelane.schema import ARRIVAL_ORDER, EVENT_TIME, EVENT_TYPES, TAXI
from farelane.scratch import materialize
from farelane.sinks.tables import ChangeLog, LabelledLog, is_in_periods, collect_periods
from farelane.streaming.carry import TimeRangeBuffer, KeyedState, count_recent_arrivals
from farelane.streaming.job import Batch, OrderedJob, WindowedJob

_OLD_PROFIT = "_old_profit"


class AreaProfitability(OrderedJob):
    """Logs each cell's mean revenue divided by its empty-taxi count, from a single trip stream.

    Profit and empty-taxi rows are buffered by time rather than held in join state, so a row is
    matched no matter how late it arrives. Each pair is logged in the batch that completes it.
    """

    def __init__(
        self,
        folder: Folder,
        window: timedelta = HALF_HOUR,
        within: timedelta = QUARTER_HOUR,
    ):
        super().__init__(folder)
        self.window, self.within = window, within
        self.takings = KeyedState(
            folder / "state" / "takings",
            CELL_COLUMNS,
            f"{CELL_TYPES}, takings {TOTAL_CENTS_TYPE}, n_fares long",
        )
        self.last_trips = KeyedState(
            folder / "state" / "last_trips",
            TAXI,
            "medallion string, dropoff_datetime timestamp, ending_cell_x int, ending_cell_y int",
        )
        schema = f"{EVENT_TYPES}, {CELL_TYPES}"
        range_args = EVENT_TIME, max(window, within), within
        self.profits = TimeRangeBuffer(
            folder / "profit_rows", f"{schema}, profit double", *range_args
        )
        self.empties = TimeRangeBuffer(
            folder / "empty_rows", f"{schema}, empty_taxis bigint", *range_args
        )
        self.joined = LabelledLog(
            folder / "log",
            "Q2",
            f"profit_seq bigint, empty_seq bigint, {CELL_TYPES}, profitability double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return profit.gridded_trips(stream)

    def facts(self) -> dict[str, Column]:
        return {**super().facts(), **self.profits.facts()}

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        profits = self._profit_rows(batch)
        events = self._empty_events(batch)
        old_profits = self.profits.near(events, CELL_COLUMNS, batch)
        old_empty_taxis = self.empties.near(
            events.unionByName(profits.drop("profit")), CELL_COLUMNS, batch
        )
        counts = count_recent_arrivals(
            events, old_empty_taxis, CELL_COLUMNS, self.window, "empty_taxis"
        )
        empty_taxis = materialize(counts)
        self.profits.add(profits, batch)
        self.empties.add(empty_taxis, batch)
        self.log(
            self.joined,
            self._new_pairs(profits, empty_taxis, old_profits, old_empty_taxis),
            batch,
        )

    def _profit_rows(self, batch: Batch) -> DataFrame:
        fares = profit.select_gridded_short_fares(batch.rows)
        aggs = profit.takings_aggregates()
        totals = self.takings.running(fares, ARRIVAL_ORDER, batch, **aggs)
        return materialize(profit.to_profit_rows(totals))

    def _empty_events(self, batch: Batch) -> DataFrame:
        with_previous = self.last_trips.previous(
            batch.rows, ARRIVAL_ORDER, batch, **profit.PREVIOUS_DROPOFF_COLUMNS
        )
        return materialize(profit.select_empty_taxi_events(with_previous))

    def _new_pairs(
        self,
        profits: DataFrame,
        empty_taxis: DataFrame,
        old_profits: DataFrame,
        old_empty_taxis: DataFrame,
    ) -> DataFrame:
        """Return the pairs with at least one new row, using one join that excludes old-old pairs.

        The join key includes whether the profit row is old. Every empty-taxi row is joined to new
        profit rows. New ones are also joined to old profit rows, if any are close in event time.
        """
        within = self.within
        new = F.lit(False)
        old = F.lit(True)
        (old_periods,) = old_profits.agg(
            collect_periods(EVENT_TIME, within, within, within)
        ).first()
        join_flags = F.when(
            is_in_periods(EVENT_TIME, within, old_periods), F.array(new, old)
        )
        left = profits.withColumn(_OLD_PROFIT, new)
        left = left.unionByName(old_profits.withColumn(_OLD_PROFIT, old))
        right = empty_taxis.withColumn(
            _OLD_PROFIT, F.explode(join_flags.otherwise(F.array(new)))
        )
        right = right.unionByName(old_empty_taxis.withColumn(_OLD_PROFIT, new))
        return profit.join_profitability(left, right, within, _OLD_PROFIT)

    def result(self) -> DataFrame:
        return self.joined.entries()


class MedianTakings(WindowedJob):
    """Estimates median trip revenue per cell and day, which is robust to outlier tips and refunds.

    The state per cell and day is a quantile sketch whose rank error is at most 1 / `accuracy`.
    """

    def __init__(self, folder: Folder, accuracy: int = 1_000):
        super().__init__(folder)
        self.accuracy = accuracy
        self.medians = ChangeLog(
            folder / "medians",
            f"day date, {CELL_TYPES}, n_trips bigint, median_takings double",
            ["day", *CELL_COLUMNS],
            "day",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        median = F.percentile_approx("takings", 0.5, self.accuracy)
        fares = profit.select_short_fares(stream)
        return aggregate_tumbling_windows(
            fares, EVENT_TIME, DAY, CELL_COLUMNS, n_trips=F.count("*"), median=median
        )

    def absorb(self, batch: Batch) -> None:
        updates = batch.rows.withColumns(
            {"day": F.to_date(WINDOW_START), "median_takings": to_dollars("median")}
        )
        self.medians.record(updates, batch.id)

    def result(self) -> DataFrame:
        return self.medians.latest()
