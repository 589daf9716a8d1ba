"""Console consumer that prints three reports on messages batched by broker timestamp."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions import text
from farelane.functions.grid import (
    COARSE_GRID,
    ROUTE_COLUMNS,
    passes_lenient_bounds_check,
    route_key,
)
from farelane.functions.money import TOTAL_CENTS_TYPE, to_cents, to_dollars
from farelane.functions.times import FIVE_MINUTES, HALF_HOUR, floor_time, to_micros
from farelane.operators.ranking import RANK, descending_key, top_k
from farelane.operators.running import count, running
from farelane.scratch import materialize, materialize_and_measure, temporary_checkpoints
from farelane.sinks.console import print_lines
from farelane.sinks.tables import (
    BatchMetadataStore,
    ChangeLog,
    UpsertTable,
    collect_days,
)
from farelane.streaming.job import MAX_BROADCAST_BATCH, Batch, MicroBatchJob

ROUTE_TIPS = "route_tips"
TOP_ROUTES = "top_routes"
BEST_TAXI = "best_taxi"

_BATCH_END = "batch_end"
_REPORT_KEY = [_BATCH_END, "report"]


class BatchReports(MicroBatchJob):
    """Prints route tips, top routes and the best-tipped taxis for each batch of broker time.

    Each report covers the trips received within its span before `batch_end`; the taxi report uses
    tumbling windows. Reports are printed once a later message arrives, or on `finish`, and are
    reprinted if late data from a lagging partition updates them.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        batch_length: timedelta = FIVE_MINUTES,
        tips_span: timedelta = FIVE_MINUTES,
        routes_span: timedelta = HALF_HOUR,
        taxis_span: timedelta = HALF_HOUR,
        n_routes: int = 10,
        n_taxis: int = 1,
    ):
        super().__init__(folder)
        if any(span % batch_length for span in (tips_span, routes_span, taxis_span)):
            raise ValueError("Each span has to be a whole number of batches.")
        self.periods = {
            ROUTE_TIPS: (tips_span, batch_length),
            TOP_ROUTES: (routes_span, batch_length),
            BEST_TAXI: (taxis_span, taxis_span),
        }
        self.lengths = {TOP_ROUTES: n_routes, BEST_TAXI: n_taxis}
        schema = f"{_BATCH_END} timestamp, report string, item string, tip double, total {TOTAL_CENTS_TYPE}"
        self.entries = ChangeLog(
            folder / "entries", schema, [*_REPORT_KEY, "item"], _BATCH_END
        )
        self._unprinted = UpsertTable(
            folder / "state" / "unprinted", f"{_BATCH_END} timestamp"
        )
        self._bookmarks = BatchMetadataStore(folder / "state" / "bookmark")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate validated trips to the max `tip` or summed `total` per window, report and item."""
        route = route_key()
        in_bounds = passes_lenient_bounds_check()
        entries = (
            self._entry(
                ROUTE_TIPS,
                route,
                tip=F.when(in_bounds, F.col("tip_amount")).otherwise(0.0),
            ),
            self._entry(TOP_ROUTES, route, total=in_bounds.cast("int")),
            self._entry(BEST_TAXI, F.col("medallion"), total=to_cents("tip_amount")),
        )
        return (
            stream.withColumns(dict(zip(ROUTE_COLUMNS, COARSE_GRID.indexes())))
            .select(F.inline(F.array(*entries)))
            .filter("item IS NOT NULL AND (tip IS NOT NULL OR total IS NOT NULL)")
            .withColumn(_BATCH_END, F.explode("ends"))
            .groupBy(*_REPORT_KEY, "item")
            .agg(F.max("tip").alias("tip"), F.sum("total").alias("total"))
        )

    def _entry(
        self,
        report: str,
        item: Column,
        tip: Column | None = None,
        total: Column | None = None,
    ) -> Column:
        span, slide = self.periods[report]
        start = floor_time("received_at", slide)
        return F.struct(
            F.lit(report).alias("report"),
            F.sequence(start + slide, start + span, F.lit(slide)).alias("ends"),
            item.alias("item"),
            F.lit(tip).cast("double").alias("tip"),
            F.lit(total).cast(TOTAL_CENTS_TYPE).alias("total"),
        )

    def facts(self) -> dict[str, Column]:
        """Derive `clock`, the start of the latest non-empty batch, from the last route tips window."""
        last_end = F.max(
            F.when(F.col("report") == ROUTE_TIPS, F.unix_micros(_BATCH_END))
        )
        return {"clock": last_end - to_micros(self.periods[ROUTE_TIPS][0])}

    def absorb(self, batch: Batch) -> None:
        self.entries.record(batch.rows, batch.id)
        timestamps = (self._bookmarks.read(batch.id).get("clock"), batch.facts["clock"])
        broker_time = max((ts for ts in timestamps if ts is not None), default=None)
        batch_ends = (
            self._unprinted.read(batch.id)
            .union(batch.rows.select(_BATCH_END))
            .distinct()
        )
        is_closed = (F.unix_micros(_BATCH_END) <= F.lit(broker_time)).eqNullSafe(True)
        self._print(batch_ends.filter(is_closed), batch.id + 1)
        self._unprinted.replace(batch_ends.filter(~is_closed), batch.id)
        self._bookmarks.write({"clock": broker_time}, batch.id)

    def finish(self) -> None:
        with temporary_checkpoints():
            self._print(self._unprinted.read(), self._unprinted.next_batch())

    def result(self) -> DataFrame:
        return self._ranked(self.entries.latest())

    def _print(self, batch_ends: DataFrame, before_batch_id: int) -> None:
        batch_ends, metrics = materialize_and_measure(
            batch_ends, days=collect_days(_BATCH_END), size=F.count("*")
        )
        if metrics["size"]:
            batch_ends = (
                F.broadcast(batch_ends)
                if metrics["size"] <= MAX_BROADCAST_BATCH
                else batch_ends
            )
            ranked = self._ranked(
                self.entries.look_up(batch_ends, before_batch_id, metrics["days"])
            )
            line = F.concat_ws(
                " ", *_REPORT_KEY, RANK, text.format_result_line("item", "value")
            )
            print_lines(ranked.orderBy(*_REPORT_KEY, RANK), line)

    def _ranked(self, entries: DataFrame) -> DataFrame:
        entries = materialize(entries)
        tips = entries.filter(F.col("report") == ROUTE_TIPS).withColumn(
            "place", descending_key("tip")
        )
        rankings = [
            running(tips, [_BATCH_END], ["place", "item"], **{RANK: count()}).drop(
                "place"
            )
        ]
        for report, k in self.lengths.items():
            report_rows = entries.filter(F.col("report") == report)
            rankings.append(
                top_k(report_rows, [_BATCH_END], [descending_key("total"), "item"], k)
            )
        total = F.when(F.col("report") == BEST_TAXI, to_dollars("total")).otherwise(
            F.col("total")
        )
        value = F.coalesce("tip", total).alias("value")
        return reduce(DataFrame.unionByName, rankings).select(
            *_REPORT_KEY, RANK, "item", value
        )
