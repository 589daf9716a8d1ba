"""Streaming jobs that rank the most frequent routes."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions import text
from farelane.functions.grid import ROUTE_COLUMNS, ROUTE_TYPES
from farelane.functions.times import FIVE_MINUTES, HALF_HOUR
from farelane.operators.ranking import RANK, descending_key, global_top_k
from farelane.operators.windows import WINDOW_START
from farelane.plans import routes
from farelane.plans.exports import with_footers
from farelane.schema import EVENT_TIME, EVENT_TYPES
from farelane.sinks.console import print_rankings
from farelane.sinks.tables import LabelledLog, TextReport, UpsertTable
from farelane.streaming.carry import TimeRangeBuffer, count_recent_arrivals
from farelane.streaming.job import Batch, OrderedJob, WindowedJob


class RouteLeaderboard(OrderedJob):
    """Counts trips on each incoming trip's route over the last `window`, keeping the top `k` counts.

    A late trip's window is based on its own drop-off time, and earlier counts are not updated.
    """

    def __init__(self, folder: Folder, window: timedelta = HALF_HOUR, k: int = 10):
        super().__init__(folder)
        self.window, self.k = window, k
        count_schema = f"{ROUTE_TYPES}, n_trips bigint"
        self.counts = LabelledLog(
            folder / "log", "Q1", f"{EVENT_TYPES}, {count_schema}"
        )
        trip_schema = f"{EVENT_TYPES}, {ROUTE_TYPES}"
        self.trips = TimeRangeBuffer(
            folder / "state" / "trips", trip_schema, EVENT_TIME, window, timedelta(0)
        )
        self.board = UpsertTable(
            folder / "leaderboard", f"rank int, seq bigint, {count_schema}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return routes.select_timed_routes(stream)

    def facts(self) -> dict[str, Column]:
        return {**super().facts(), **self.trips.facts()}

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        buffered_trips = self.trips.near(batch.rows, ROUTE_COLUMNS, batch)
        self.trips.add(batch.rows, batch)
        counts = count_recent_arrivals(
            batch.rows, buffered_trips, ROUTE_COLUMNS, self.window, "n_trips"
        )
        updates = self.log(self.counts, counts, batch)
        candidates = (
            self.board.read(batch.id).drop(RANK).unionByName(updates.drop(EVENT_TIME))
        )
        top_counts = global_top_k(
            candidates, [descending_key("n_trips"), *ROUTE_COLUMNS, "seq"], self.k
        )
        self.board.replace(top_counts, batch.id)

    def result(self) -> DataFrame:
        return self.board.read()


def _rerank(ranking: UpsertTable, batch: Batch, k: int) -> DataFrame:
    """Recompute and store the rankings for the days affected by a batch of updated counts.

    Counts never decrease, so only a window's previous top `k` and updated routes need ranking.
    """
    previous_top = ranking.read(batch.id, batch.facts["days"]).drop(RANK)
    batch_top = routes.rank_top_routes(batch.rows, k).drop(RANK)
    keys = [name for name in previous_top.columns if name != "n_trips"]
    counts = (
        previous_top.unionByName(batch_top)
        .groupBy(*keys)
        .agg(F.max("n_trips").alias("n_trips"))
    )
    return ranking.replace(
        routes.rank_top_routes(counts, k), batch.id, batch.facts["days"]
    )


class TopRoutes(WindowedJob):
    """Maintains the `k` most frequent routes per window, as a table and a text report."""

    def __init__(
        self,
        folder: Folder,
        window: timedelta = HALF_HOUR,
        k: int = 10,
        time: str = EVENT_TIME,
    ):
        super().__init__(folder)
        self.window, self.k, self.time = window, k, time
        self.ranking = UpsertTable(
            folder / "ranking",
            f"window_start timestamp, rank int, {ROUTE_TYPES}, n_trips bigint",
            WINDOW_START,
        )
        self.report = TextReport(folder / "report")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return routes.route_counts(stream, self.window, self.time)

    def absorb(self, batch: Batch) -> None:
        entries = routes.format_report_entries(
            _rerank(self.ranking, batch, self.k), self.window
        )
        lines = with_footers(entries, text.ROUTES_FOOTER)
        self.report.replace(lines, batch.id, batch.facts["days"])

    def result(self) -> DataFrame:
        return self.ranking.read()


class HoppingTopRoutes(WindowedJob):
    """Maintains and prints the `k` most frequent routes over the last `window`, every `slide`."""

    def __init__(
        self,
        folder: Folder,
        window: timedelta = HALF_HOUR,
        slide: timedelta = FIVE_MINUTES,
        k: int = 10,
    ):
        super().__init__(folder)
        self.window, self.slide, self.k = window, slide, k
        self.ranking = UpsertTable(
            folder / "ranking",
            "window_start timestamp, rank int, route_key string, n_trips bigint",
            WINDOW_START,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return routes.hopping_route_counts(stream, self.window, self.slide)

    def absorb(self, batch: Batch) -> None:
        windows = batch.rows.select(WINDOW_START).distinct()
        updates = _rerank(self.ranking, batch, self.k).join(windows, WINDOW_START)
        print_rankings(
            updates, "Top routes from", text.format_result_line("route_key", "n_trips")
        )

    def result(self) -> DataFrame:
        return self.ranking.read()
