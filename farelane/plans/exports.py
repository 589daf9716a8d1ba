"""CSV exports for downstream systems and human-readable text reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions.text import ROUTES_FOOTER
from farelane.functions.times import HALF_HOUR
from farelane.operators.ranking import RANK
from farelane.operators.windows import WINDOW_START
from farelane.plans import routes
from farelane.scratch import materialize
from farelane.sinks.runs import new_run
from farelane.sources.lines import is_serializable, encode_trip_line

_FOOTER_POSITION = 2**31 - 1


def export_trips(trips: DataFrame, output: str) -> DataFrame:
    """Replace the previous export and return each exported trip's `seq` and `csv_line`.

    The run's `lines` folder holds gzipped CSV without a header, which the archive loader accepts.
    Trips that would not round-trip through CSV are quarantined in the run's `unwritable` table.
    """
    lines = trips.filter(is_serializable()).select(
        "seq", encode_trip_line().alias("csv_line")
    )
    lines = materialize(lines)
    with new_run(Folder(trips.sparkSession, output)) as run:
        lines.select("csv_line").write.text((run / "lines").path, compression="gzip")
        trips.filter(~is_serializable()).write.parquet((run / "unwritable").path)
    return lines


def with_footers(entries: DataFrame, footer_format: str) -> DataFrame:
    """Convert report entries to lines with a `position` and `value`, adding a footer per window."""
    footers = entries.filter(F.col(RANK) == 1).select(
        WINDOW_START,
        F.lit(_FOOTER_POSITION),
        F.format_string(footer_format, "window_label"),
    )
    body = entries.selectExpr(WINDOW_START, "rank AS position", "report_line AS value")
    return body.union(footers)


def export_top_routes(
    trips: DataFrame, output: str, window: timedelta = HALF_HOUR
) -> DataFrame:
    """Replace the text report of the top routes and return its entries.

    Read in file name order, the run's `report` folder lists the windows chronologically.
    """
    entries = materialize(
        routes.format_report_entries(routes.top_routes(trips, window), window)
    )
    lines = with_footers(entries, ROUTES_FOOTER).orderBy(WINDOW_START, "position")
    with new_run(Folder(trips.sparkSession, output)) as run:
        lines.select("value").write.text((run / "report").path)
    return entries
