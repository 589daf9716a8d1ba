"""Command-line interface. See `python -m farelane --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from farelane import schema
from farelane.files import Folder
from farelane.operators.windows import with_watermark
from farelane.plans import exports, loads
from farelane.plans.repair import RouteReport
from farelane.queries import history, learned, live, stored
from farelane.session import build_session, defaults
from farelane.sinks.console import print_table
from farelane.sinks.runs import current_run
from farelane.sources.archive import read_numbered_archive, stream_archive
from farelane.sources.messages import (
    KAFKA_RETENTION,
    RETENTION_SETTING,
    MessageSource,
    message_trips,
)
from farelane.sources.tables import read_table, stream_folder
from farelane.streaming import (
    congestion,
    consumer,
    custom,
    forecast,
    idle,
    profit,
    routes,
    tips,
)
from farelane.streaming.batch_reports import BatchReports
from farelane.streaming.job import Job, OrderedJob, WindowedJob, await_queries
from farelane.streaming.tables import (
    ArchiveTotals,
    IngestMessages,
    LateTrips,
    TaxiState,
)
from farelane.streaming.topic import InTopicOrder, OrderedTopic

Arguments = argparse.Namespace

QUERY_REGISTRY = {
    name: function
    for module in (history, stored, learned, live)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _messages(spark: SparkSession, arguments: Arguments) -> DataFrame:
    kafka_args = arguments.brokers, arguments.topic, arguments.partitions
    folder = arguments.messages or arguments.source
    return MessageSource(*kafka_args, folder, arguments.batch_size).stream(spark)


def _message_trips(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return message_trips(_messages(spark, arguments), arguments.max_lateness)


def _trips(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return stream_folder(spark, arguments.source, schema.TRIPS, arguments.batch_size)


def _unordered_trips(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if not arguments.source:
        return _message_trips(spark, arguments)
    trips = _trips(spark, arguments)
    if arguments.max_lateness is None:
        return trips
    return with_watermark(trips, schema.EVENT_TIME, arguments.max_lateness)


def _archive(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return stream_archive(spark, arguments.source, arguments.batch_size)


JOBS: dict[str, tuple[type[Job], Callable[[SparkSession, Arguments], DataFrame]]] = {
    "route-leaderboard": (routes.RouteLeaderboard, _trips),
    "area-profitability": (profit.AreaProfitability, _trips),
    "median-takings": (profit.MedianTakings, _unordered_trips),
    "idle-mean-alerts": (idle.IdleMeanAlerts, _trips),
    "fleet-idle-log": (idle.FleetIdleLog, _trips),
    "unrehired-taxis": (idle.UnrehiredTaxis, _trips),
    "congested-cells": (congestion.CongestedCells, _trips),
    "expiring-congestion": (congestion.ExpiringCongestion, _trips),
    "daily-tips": (tips.DailyTips, _unordered_trips),
    "cell-tip-records": (tips.CellTipRecords, _trips),
    "tip-forecast": (forecast.TipForecast, _trips),
    "late-trips": (LateTrips, _trips),
    "taxi-state": (TaxiState, _trips),
    "tips-by-wait": (custom.CustomJob, _trips),
    "top-routes": (routes.TopRoutes, _message_trips),
    "top-routes-hopping": (routes.HoppingTopRoutes, _message_trips),
    "idle-sum-alerts": (idle.IdleSumAlerts, _message_trips),
    "best-tipped-taxi": (tips.BestTippedTaxi, _message_trips),
    "route-tip-totals": (tips.RouteTipTotals, _message_trips),
    "route-tip-max": (tips.RouteTipMax, _message_trips),
    "tip-hall-of-fame": (tips.TipHallOfFame, _message_trips),
    "batch-reports": (BatchReports, _message_trips),
    "batch-route-tips": (custom.BatchRouteTips, _message_trips),
    "unsummable-amounts": (custom.UnsummableAmounts, _unordered_trips),
    "ordered-topic": (OrderedTopic, _messages),
    "ingest": (IngestMessages, _messages),
    "four-reports": (consumer.FourReports, _messages),
    "wall-clock-reports": (consumer.WallClockReports, _messages),
    "archive-totals": (ArchiveTotals, _archive),
}


def _list(arguments: Arguments) -> None:
    """List the available queries and streaming jobs."""
    jobs = {name: job for name, (job, _) in JOBS.items()}
    for heading, registry in (("Queries", QUERY_REGISTRY), ("Standing jobs", jobs)):
        print(f"{heading}:")
        for name, item in registry.items():
            options = map(_option, item.default_settings()) if name in jobs else ()
            print(f"  {name}: {inspect.getdoc(item).splitlines()[0]}", *options)


def _query(arguments: Arguments) -> None:
    """Run a query over a folder of tables."""
    result = QUERY_REGISTRY[arguments.name](build_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _print(result, arguments)


def _run(arguments: Arguments) -> None:
    """Start or resume a streaming job."""
    spark, (job_type, read_source) = build_session(), JOBS[arguments.name]
    needs_seq = read_source is _trips and not arguments.source
    if arguments.max_lateness is not None and not issubclass(job_type, WindowedJob):
        raise SystemExit(f"{arguments.name} does not take --max-lateness.")
    if read_source is _archive and not arguments.source:
        raise SystemExit(f"{arguments.name} reads a --source folder, not a topic.")
    if (needs_seq or job_type is OrderedTopic) and not arguments.partitions:
        raise SystemExit(
            f"{arguments.name} depends on order; name all the topic's --partitions."
        )

    job = job_type.at(
        spark,
        arguments.output,
        arguments.fresh,
        arguments.echo,
        **_get_job_settings(arguments),
    )
    needs_topic_order = read_source is _message_trips and isinstance(job, OrderedJob)
    if needs_seq or (needs_topic_order and arguments.partitions):
        job = InTopicOrder(job, arguments.partitions)
        read_source = _messages
    with defaults(
        spark, {RETENTION_SETTING: KAFKA_RETENTION} if arguments.brokers else {}
    ):
        trigger_interval = (
            None if arguments.once or arguments.finish else arguments.every
        )
        await_queries(job.start(read_source(spark, arguments), trigger_interval))
    if arguments.finish:
        job.finish()


def _show(arguments: Arguments) -> None:
    """Show a streaming job's current result."""
    run = current_run(Folder(build_session(), arguments.output))
    _print(
        JOBS[arguments.name][0](run, **_get_job_settings(arguments)).result(), arguments
    )


def _print(result: DataFrame, arguments: Arguments) -> None:
    print_table(result if arguments.rows is None else result.limit(arguments.rows))


def _get_job_settings(arguments: Arguments) -> dict[str, object]:
    """Return the job settings passed on the command line, rejecting unsupported options."""
    job_type = JOBS[arguments.name][0]
    values = ((name, getattr(arguments, name)) for name in _get_setting_types())
    overrides = {name: value for name, value in values if value is not None}
    if unsupported := overrides.keys() - job_type.default_settings().keys():
        raise SystemExit(f"{arguments.name} does not take {_option(min(unsupported))}.")
    if (
        vars(arguments).get("partitions")
        and "partitions" in inspect.signature(job_type).parameters
    ):
        overrides["partitions"] = arguments.partitions
    return overrides


def _get_setting_types() -> dict[str, type]:
    settings = (
        setting
        for job, _ in JOBS.values()
        for setting in job.default_settings().items()
    )
    return {name: type(default) for name, default in settings}


def _option(setting: str) -> str:
    return "--" + setting.replace("_", "-")


def _publish(arguments: Arguments) -> None:
    """Publish the top routes from a Parquet trip table, as of the close of each window."""
    trips = read_table(build_session(), arguments.source, schema.TRIPS)
    RouteReport.publish(trips, arguments.output)


def _repair(arguments: Arguments) -> None:
    """Backfill late-arriving trips into a published report and show the corrections."""
    report = RouteReport.at(build_session(), arguments.output)
    report.repair(arguments.days)
    is_unchanged = (
        "published_rank <=> corrected_rank AND published_trips = corrected_trips"
    )
    print_table(report.comparison().filter(f"NOT ({is_unchanged})"))


def _load(arguments: Arguments) -> None:
    """Load a folder of gzipped archive files into a trip table."""
    spark = build_session()
    if arguments.bad_lines == "quarantine":
        result = loads.load_archive(spark, arguments.source, arguments.output)
        print(
            f"Loaded {result.trips.count()} trips and quarantined {result.quarantine.count()} lines."
        )
    else:
        lines = read_numbered_archive(spark, arguments.source)
        report = loads.load_lines_strict(
            lines, arguments.output, fail=arguments.bad_lines == "fail"
        )
        print_table(report.drop("first_bad_line_id").orderBy("accepted", "file_name"))


def _merge(arguments: Arguments) -> None:
    """Upsert archive lines and messages into the history, keeping each trip's latest version."""
    spark = build_session()
    trip_history = loads.TripHistory(spark, arguments.output)
    if arguments.lines:
        trip_history.merge_lines(read_table(spark, arguments.lines, schema.LINES))
    if arguments.messages:
        trip_history.merge_messages(
            read_table(spark, arguments.messages, schema.MESSAGES)
        )
    print(f"The history holds {trip_history.read().count()} trips.")


def _export(arguments: Arguments) -> None:
    """Export a Parquet trip table as gzipped CSV or as a text report of top routes."""
    export = exports.export_top_routes if arguments.top_routes else exports.export_trips
    export(
        read_table(build_session(), arguments.source, schema.TRIPS), arguments.output
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "farelane", description="Taxi-trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list)

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERY_REGISTRY, metavar="QUERY")
    query.add_argument("--data", required=True, help="the folder that holds the tables")
    query.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )

    run = add_command("run", _run)
    run.add_argument("name", choices=JOBS, metavar="JOB")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", help="a folder in which trips, messages or files arrive"
    )
    source.add_argument("--messages", help="a folder of messages, in place of a topic")
    source.add_argument("--brokers", help="Kafka brokers, as host:port,...")
    run.add_argument("--topic")
    run.add_argument(
        "--partitions", type=int, nargs="+", help="the topic's partitions to follow"
    )
    run.add_argument(
        "--batch-size", type=int, help="messages, or a folder's files, per batch"
    )
    run.add_argument(
        "--output", required=True, help="the folder for results and checkpoints"
    )
    run.add_argument(
        "--every", type=_seconds, default="5", help="seconds between batches"
    )
    run.add_argument(
        "--once", action="store_true", help="stop when the source is drained"
    )
    run.add_argument(
        "--finish", action="store_true", help="the same, and hold nothing back"
    )
    run.add_argument(
        "--fresh", action="store_true", help="replace the last run; do not resume it"
    )
    run.add_argument(
        "--echo", action="store_true", help="show logged rows on the console too"
    )
    run.add_argument(
        "--max-lateness", type=_seconds, help="drop trips this many seconds late"
    )

    show = add_command("show", _show)
    show.add_argument("name", choices=JOBS, metavar="JOB")
    show.add_argument(
        "--output", required=True, help="the folder that the job was given"
    )
    for display_parser in (query, show):
        display_parser.add_argument("--rows", type=int, help="show only so many rows")
    for name, setting_type in _get_setting_types().items():
        parse, unit = (_seconds, "SECONDS") if setting_type is timedelta else (int, "N")
        for job_parser in (run, show):
            job_parser.add_argument(
                _option(name), type=parse, metavar=unit, help="see `list`"
            )

    load = add_command("load", _load)
    export = add_command("export", _export)
    for io_parser in (load, export, add_command("publish", _publish)):
        io_parser.add_argument("--source", required=True)
        io_parser.add_argument("--output", required=True)
    load.add_argument(
        "--bad-lines",
        choices=["quarantine", "refuse-file", "fail"],
        default="quarantine",
    )
    export.add_argument("--top-routes", action="store_true")

    repair = add_command("repair", _repair)
    repair.add_argument(
        "--output", required=True, help="the folder that `publish` was given"
    )
    repair.add_argument(
        "--days", nargs="+", metavar="YYYY-MM-DD", help="repair only these days"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("--lines", help="a Parquet table of archive lines")
    merge.add_argument("--messages", help="a Parquet table of messages")
    merge.add_argument("--output", required=True, help="the history, new or existing")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)
