"""Jobs that load, merge and export stored tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.plans import estimates, exports, loads
from farelane.plans.repair import RouteReport
from farelane.schema import RECORD_FIELDS
from farelane.scratch import new_work_folder
from farelane.sources.archive import write_archive
from farelane.sources.tables import read_lines, read_messages, read_trips


def load_trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines as a gzipped archive, then load it and return the typed trips."""
    folder = new_work_folder(spark, "archive")
    archive_path = (folder / "files").path
    tables_path = (folder / "tables").path
    write_archive(read_lines(spark, data_dir), archive_path)
    return loads.load_archive(spark, archive_path, tables_path).trips.select(
        *RECORD_FIELDS
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected archive lines, each with its rejection reason and invalid field."""
    output_path = new_work_folder(spark, "load").path
    return loads.load_lines(read_lines(spark, data_dir), output_path).quarantine


def strict_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each archive file, where one invalid line fails the whole file."""
    return loads.load_lines_strict(
        read_lines(spark, data_dir), new_work_folder(spark, "load").path
    )


def merge_archive_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive and the topic into one table, keeping the latest version of each trip."""
    history = loads.TripHistory(spark, new_work_folder(spark, "history").path)
    history.merge_lines(read_lines(spark, data_dir))
    history.merge_messages(read_messages(spark, data_dir))
    return history.read()


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips as gzipped CSV lines that the archive loader can read back."""
    return exports.export_trips(
        read_trips(spark, data_dir), new_work_folder(spark, "export").path
    )


def top_routes_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top ten routes per 30-minute window as a dated text report."""
    return exports.export_top_routes(
        read_trips(spark, data_dir), new_work_folder(spark, "report").path
    )


def approx_weekly_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct route counts from stored sketches."""
    output_path = new_work_folder(spark, "summaries").path
    return estimates.approx_weekly_routes(read_trips(spark, data_dir), output_path)


def repair_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published top routes per 30-minute window with those corrected for late trips."""
    report = RouteReport.publish(
        read_trips(spark, data_dir), new_work_folder(spark, "report").path
    )
    report.repair()
    return report.comparison()
