"""Streaming queries that replay a stored table in batches, stopping the job after each batch."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from farelane.schema import (
    DURATION,
    EVENT_TIME,
    MESSAGE_ID,
    COORDINATE_COLUMNS,
    TAXI_AND_TIMES,
)
from farelane.scratch import new_work_folder
from farelane.sources.messages import message_trips, sound_messages
from farelane.sources.replay import (
    replay_archive,
    replay_backlog,
    replay_messages,
    replay_trips,
)
from farelane.sources.tables import read_lines, read_messages, read_trips
from farelane.streaming.batch_reports import BatchReports
from farelane.streaming.congestion import CongestedCells, ExpiringCongestion
from farelane.streaming.consumer import FourReports, WallClockReports
from farelane.streaming.custom import BatchRouteTips, CustomJob
from farelane.streaming.forecast import TipForecast
from farelane.streaming.idle import (
    FleetIdleLog,
    IdleMeanAlerts,
    IdleSumAlerts,
    UnrehiredTaxis,
)
from farelane.streaming.job import Job
from farelane.streaming.profit import AreaProfitability, MedianTakings
from farelane.streaming.routes import HoppingTopRoutes, RouteLeaderboard, TopRoutes
from farelane.streaming.tables import (
    ArchiveTotals,
    IngestMessages,
    LateTrips,
    TaxiState,
)
from farelane.streaming.tips import (
    BestTippedTaxi,
    CellTipRecords,
    DailyTips,
    RouteTipMax,
    RouteTipTotals,
    TipHallOfFame,
)
from farelane.streaming.topic import InTopicOrder


def _run_backfill(
    job: type[Job], spark: SparkSession, deliveries: Iterable[DataFrame]
) -> DataFrame:
    return job.at(spark, new_work_folder(spark, job.__name__).path).backfill(deliveries)


def _backfill_trips(
    job: type[Job], spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Backfill `job` from stored trips. Pass `columns` to prune the rest from the replay's copy."""
    trips = read_trips(spark, data_dir)
    return _run_backfill(
        job, spark, replay_trips(trips.select("seq", *columns) if columns else trips)
    )


def _backfill_messages(job: type[Job], spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_backfill(job, spark, replay_messages(read_messages(spark, data_dir)))


def _backfill_message_trips(
    job: type[Job], spark: SparkSession, data_dir: str
) -> DataFrame:
    deliveries = replay_messages(read_messages(spark, data_dir).drop("msg_key"))
    return _run_backfill(job, spark, map(message_trips, deliveries))


def _backfill_valid_messages(
    job: type[Job], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Backfill from valid messages without deduplication, which max aggregations do not need."""
    deliveries = replay_messages(read_messages(spark, data_dir).drop("msg_key"))
    return _run_backfill(job, spark, map(sound_messages, deliveries))


def live_route_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest 30-minute route counts observed as trips arrive."""
    return _backfill_trips(
        RouteLeaderboard, spark, data_dir, EVENT_TIME, *COORDINATE_COLUMNS
    )


def live_area_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each 250 m cell's mean revenue divided by its empty taxi count, as trips arrive."""
    return _backfill_trips(AreaProfitability, spark, data_dir)


def live_approx_median_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median revenue per 250 m cell and day."""
    return _backfill_trips(MedianTakings, spark, data_dir)


def live_idle_mean_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each arriving trip that leaves mean fleet idle time above 15 minutes."""
    return _backfill_trips(IdleMeanAlerts, spark, data_dir, *TAXI_AND_TIMES)


def live_unrehired_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a taxi reports no trip from its drop-off cell for 15 minutes."""
    return _backfill_trips(
        UnrehiredTaxis, spark, data_dir, *TAXI_AND_TIMES, *COORDINATE_COLUMNS
    )


def live_congested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the pickup cell of each sequence of four trips of increasing duration as it completes."""
    return _backfill_trips(
        CongestedCells, spark, data_dir, "medallion", DURATION, *COORDINATE_COLUMNS
    )


def live_expiring_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequences of four trips of increasing duration that complete within two hours."""
    return _backfill_trips(ExpiringCongestion, spark, data_dir)


def live_daily_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tips per taxi and day, flagging the highest total."""
    return _backfill_trips(
        DailyTips, spark, data_dir, "medallion", EVENT_TIME, "tip_amount"
    )


def live_cell_tip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running maximum tip for each arriving trip's pickup cell."""
    return _backfill_trips(
        CellTipRecords, spark, data_dir, "tip_amount", *COORDINATE_COLUMNS
    )


def live_tip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a tip forecast on every 15th arriving trip, based on the latest 25,000 trips."""
    return _backfill_trips(TipForecast, spark, data_dir)


def live_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order trips: those that arrived after a trip with a later drop-off time."""
    return _backfill_trips(LateTrips, spark, data_dir)


def live_taxi_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's latest drop-off and running totals."""
    return _backfill_trips(TaxiState, spark, data_dir)


def live_custom_trip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example report built from user-supplied functions on the trip stream."""
    return _backfill_trips(CustomJob, spark, data_dir)


def live_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten most frequent routes per 30-minute window from messages."""
    return _backfill_message_trips(TopRoutes, spark, data_dir)


def live_top_routes_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten most frequent routes per 30-minute window (5-minute slide) from messages."""
    return _backfill_message_trips(HoppingTopRoutes, spark, data_dir)


def live_idle_sum_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows with at least ten minutes of total idle time from messages.

    `idle_ms` is cast to a 64-bit integer here and is null on overflow. The alert message and the
    stored table keep the exact value.
    """
    alerts = _backfill_message_trips(IdleSumAlerts, spark, data_dir)
    return alerts.withColumn("idle_ms", alerts.idle_ms.try_cast("long"))


def live_best_tipped_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the taxi with the highest total tips per 30-minute window from messages."""
    return _backfill_message_trips(BestTippedTaxi, spark, data_dir)


def live_route_tip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running tip total for each trip's route from messages."""
    return _backfill_message_trips(RouteTipTotals, spark, data_dir)


def live_route_tip_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum tip per route and 5-minute window from messages."""
    return _backfill_valid_messages(RouteTipMax, spark, data_dir)


def live_tip_hall_of_fame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank the all-time maximum tip per route from messages."""
    return _backfill_valid_messages(TipHallOfFame, spark, data_dir)


def live_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report route tips, top routes and the top taxi per 5 minutes of broker time from messages."""
    return _backfill_message_trips(BatchReports, spark, data_dir)


def live_batch_route_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum tip per route within each micro-batch of messages."""
    return _backfill_valid_messages(BatchRouteTips, spark, data_dir)


def live_ordered_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's trip numbered in topic order, with the running mean fleet idle time."""
    messages = read_messages(spark, data_dir)
    # Collects only one row per topic partition, in place of a broker metadata request.
    partitions = [
        row[0] for row in messages.select("msg_partition").distinct().collect()
    ]
    job = InTopicOrder(
        FleetIdleLog.at(spark, new_work_folder(spark, "topic").path), partitions
    )
    idle_log_df = job.backfill(replay_backlog(messages))
    return (
        job.topic.result()
        .join(idle_log_df, "seq")
        .select(*MESSAGE_ID, *idle_log_df.columns)
    )


def ingest_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message of the trip topic exactly once and return the typed table."""
    return _backfill_messages(IngestMessages, spark, data_dir)


def live_four_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count of each of the main consumer's four text reports."""
    return _backfill_messages(FourReports, spark, data_dir)


def live_wall_clock_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route, idle and tip reports over 30- and 60-second wall-clock windows."""
    return _backfill_messages(WallClockReports, spark, data_dir)


def watch_archive_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi's daily totals from a stream of gzipped files."""
    return _run_backfill(
        ArchiveTotals, spark, replay_archive(read_lines(spark, data_dir))
    )
