"""Publish the top routes report and correct it with late-arriving trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions.grid import ROUTE_COLUMNS, ROUTE_TYPES
from farelane.functions.times import HALF_HOUR, floor_time
from farelane.operators.ranking import RANK, descending_key, top_k
from farelane.operators.running import max_aggregate, running
from farelane.operators.windows import WINDOW_START
from farelane.plans import routes
from farelane.schema import ARRIVAL_ORDER, EVENT_TIME, EVENT_TYPES
from farelane.scratch import materialize, materialize_and_measure, temporary_checkpoints
from farelane.session import use_utc
from farelane.sinks.runs import current_run, new_run
from farelane.sinks.tables import (
    AppendTable,
    Days,
    UpsertTable,
    collect_days,
    is_in_days,
)

_ENTRY_KEY = [WINDOW_START, *ROUTE_COLUMNS]
_ENTRY_KEY_TYPES = f"{WINDOW_START} timestamp, {ROUTE_TYPES}"


class RouteReport:
    """A stored report of published rankings, all on-time counts, late trips and corrections.

    A repair recomputes whole days from the original counts and all late trips, and replaces each
    day atomically. It is idempotent and can be interrupted or split across several runs.
    """

    def __init__(self, run_folder: Folder, k: int = 10):
        self.k = k
        counts_schema = f"{_ENTRY_KEY_TYPES}, n_trips bigint"
        self.counts = AppendTable(run_folder / "counts", counts_schema, WINDOW_START)
        self.published = AppendTable(
            run_folder / "published", f"{counts_schema}, rank int"
        )
        self.late_trips = AppendTable(
            run_folder / "late_trips", f"{EVENT_TYPES}, {_ENTRY_KEY_TYPES}"
        )
        self.corrected = UpsertTable(
            run_folder / "corrected",
            f"{counts_schema}, rank int, n_late bigint",
            WINDOW_START,
        )

    @classmethod
    def publish(
        cls, trips: DataFrame, output: str, window: timedelta = HALF_HOUR, k: int = 10
    ) -> RouteReport:
        """Write each window's top routes as of window close, replacing the previous report.

        A window closes when the first trip with an event time at or after the window end arrives.
        """
        output_folder = Folder(trips.sparkSession, output)
        with temporary_checkpoints(), new_run(output_folder) as run_folder:
            report, route_trips = cls(run_folder, k), routes.select_timed_routes(trips)
            route_trips = running(
                route_trips, [], ARRIVAL_ORDER, clock=max_aggregate(EVENT_TIME)
            )
            route_trips = materialize(
                route_trips.withColumn(WINDOW_START, floor_time(EVENT_TIME, window))
            )
            is_late = F.col("clock") >= F.col(WINDOW_START) + window
            report.late_trips.add(route_trips.filter(is_late), 0)
            counts = (
                route_trips.filter(~is_late)
                .groupBy(*_ENTRY_KEY)
                .agg(F.count("*").alias("n_trips"))
            )
            report.published.add(
                routes.rank_top_routes(report.counts.append(counts, 0), k), 0
            )
        return cls(current_run(output_folder), k)

    @classmethod
    def at(cls, spark: SparkSession, output: str, k: int = 10) -> RouteReport:
        """Open the latest report published under `output`."""
        use_utc(spark)
        return cls(current_run(Folder(spark, output)), k)

    def repair(self, days: Days = None) -> None:
        """Merge the late trips for `days` (all days by default) into the corrected report.

        The corrected report holds each window's updated ranking. Published routes that dropped out
        of the ranking are retained with a null rank.
        """
        late_df = self.late_trips.read()
        late_df = (
            late_df if days is None else late_df.filter(is_in_days(WINDOW_START, days))
        )
        with temporary_checkpoints():
            late_df, metrics = materialize_and_measure(
                late_df.groupBy(*_ENTRY_KEY).agg(
                    F.count_distinct("seq").alias("n_late")
                ),
                days=collect_days(WINDOW_START),
            )
            days = metrics["days"]
            totals = materialize(
                self.counts.read(days=days)
                .join(late_df, _ENTRY_KEY, "full")
                .fillna(0)
                .withColumn("n_trips", F.col("n_trips") + F.col("n_late"))
            )
            ranked = top_k(
                totals,
                [WINDOW_START],
                [descending_key("n_trips"), *ROUTE_COLUMNS],
                self.k,
            )
            previously_ranked = totals.join(self.published.read(), _ENTRY_KEY, "semi")
            dropped = previously_ranked.join(ranked, _ENTRY_KEY, "anti")
            corrections = ranked.unionByName(dropped, allowMissingColumns=True)
            self.corrected.replace(corrections, self.corrected.next_batch(), days)

    def comparison(self) -> DataFrame:
        """Return the published and corrected rank and count for each route in either ranking.

        The published and corrected values are equal until the window is repaired.
        """
        published = self.published.read()
        corrected = self.corrected.read()
        unrepaired = published.join(corrected, WINDOW_START, "anti").withColumn(
            "n_late", F.lit(0)
        )
        published_ranks = published.select(
            *_ENTRY_KEY, F.col(RANK).alias("published_rank")
        )
        return (
            corrected.unionByName(unrepaired)
            .join(published_ranks, _ENTRY_KEY, "left")
            .selectExpr(
                *_ENTRY_KEY,
                "published_rank",
                "n_trips - n_late AS published_trips",
                "rank AS corrected_rank",
                "n_trips AS corrected_trips",
            )
        )
