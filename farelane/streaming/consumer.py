"""Consumers that fan out one message stream to several text reports.

Messages are decoded and validated once, then written to a table. Each report streams from that
table as a separate query, so a slow report does not block the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.files import Folder
from farelane.functions import text
from farelane.functions.times import MINUTE, SECOND
from farelane.operators.ranking import RANK
from farelane.operators.windows import WINDOW_START, with_watermark
from farelane.plans import routes, tips
from farelane.streaming.idle import IdleSumAlerts
from farelane.streaming.job import Job, await_queries
from farelane.streaming.routes import TopRoutes
from farelane.streaming.tables import INGESTED_AT, IngestMessages
from farelane.streaming.tips import BestTippedTaxi, RouteTipTotals
from farelane.streaming.topic import InTopicOrder


class FanOut(Job):
    """Ingests messages and runs any number of named jobs on the ingested trips."""

    def __init__(self, folder: Folder, **reports: Job):
        super().__init__(folder)
        self.ingest = IngestMessages(folder / "ingest")
        self.reports = reports

    def trips(self) -> DataFrame:
        return self.ingest.trips()

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None
    ) -> list[StreamingQuery]:
        queries = self.ingest.start(stream, trigger_interval)
        if trigger_interval is None:
            await_queries(queries)
        for report in self.reports.values():
            report.echo = self.echo
            source = stream if isinstance(report, InTopicOrder) else self.trips()
            queries += report.start(source, trigger_interval)
        return queries

    def finish(self) -> None:
        for report in self.reports.values():
            report.finish()

    @staticmethod
    def _side_by_side(report_dfs: dict[str, DataFrame]) -> DataFrame:
        labelled = (
            df.select(F.lit(name).alias("report"), "*")
            for name, df in report_dfs.items()
        )
        return reduce(DataFrame.unionByName, labelled)


class FourReports(FanOut):
    """The main consumer: top routes, idle alerts, route tips and the best-tipped taxi.

    The route tips report is order-dependent. If topic partitions may lag one another, list them
    all in `partitions` so that the report waits for them.
    """

    def __init__(self, folder: Folder, partitions: Sequence[int] = ()):
        super().__init__(
            folder,
            top_routes=TopRoutes(folder / "top_routes"),
            idle_alerts=IdleSumAlerts(folder / "idle_alerts"),
            route_tips=RouteTipTotals(folder / "route_tips"),
            best_taxi=BestTippedTaxi(folder / "best_taxi"),
        )
        self._written = {name: job.report for name, job in self.reports.items()}
        if partitions:
            self.reports["route_tips"] = InTopicOrder(
                self.reports["route_tips"], partitions
            )

    def result(self) -> DataFrame:
        """Return the line count of each written report, excluding footers."""
        n_lines = F.count_if(~text.is_footer("value")).alias("n_lines")
        return self._side_by_side(
            {name: report.read().agg(n_lines) for name, report in self._written.items()}
        )


class WallClockReports(FanOut):
    """Runs the route, idle and tip reports on short ingestion-time windows, for live monitoring.

    Trips are windowed by ingestion time regardless of event time. Ingestion time is monotonic, so
    Spark evicts a window's state once the watermark passes it. Trips remain in storage, but the
    idle report reads only the last few minutes.
    """

    def __init__(
        self,
        folder: Folder,
        window: timedelta = timedelta(seconds=30),
        idle_window: timedelta = MINUTE,
    ):
        super().__init__(
            folder,
            top_routes=TopRoutes(folder / "top_routes", window, time=INGESTED_AT),
            idle_alerts=IdleSumAlerts(
                folder / "idle_alerts",
                window=idle_window,
                slide=SECOND,
                time=INGESTED_AT,
            ),
            best_taxi=BestTippedTaxi(folder / "best_taxi", window, time=INGESTED_AT),
        )
        self.window = window
        self.idle_window = idle_window

    def trips(self) -> DataFrame:
        return with_watermark(super().trips(), INGESTED_AT, self.window)

    def result(self) -> DataFrame:
        """Return all report lines, each labelled with the wall-clock end time of its window."""
        results = {name: job.result() for name, job in self.reports.items()}
        alerts = results["idle_alerts"].select(
            WINDOW_START,
            F.lit(1).alias(RANK),
            F.col("message").alias("report_line"),
            text.format_window_label(self.idle_window).alias("window_label"),
        )
        return self._side_by_side(
            {
                "top_routes": routes.format_report_entries(
                    results["top_routes"], self.window
                ),
                "idle_alerts": alerts,
                "best_taxi": tips.report_entries(results["best_taxi"], self.window),
            }
        )
