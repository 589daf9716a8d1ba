"""Reports and alerts on taxi idle time between trips.

A gap is a trip's pickup time minus an earlier trip's drop-off time, in milliseconds. It is
negative when trips overlap. Reports on typical wait times only count gaps from 0 to `MAX_WAIT`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions import text
from farelane.functions.money import to_cents, to_dollars
from farelane.functions.numbers import all_not_null
from farelane.functions.times import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    to_millis,
    millis_between,
)
from farelane.operators.patterns import sessionize
from farelane.operators.running import (
    count,
    max_aggregate,
    min_aggregate,
    previous,
    running,
    total,
)
from farelane.operators.windows import (
    WINDOW_START,
    aggregate_hopping_windows,
    add_leading_sums,
    add_trailing_sums,
)
from farelane.schema import EVENT_ORDER, EVENT_TIME, TAXI, TAXI_AND_TIMES
from farelane.scratch import materialize

MAX_WAIT = HOUR
IDLE_SUM_THRESHOLD = timedelta(minutes=10)


def filter_timed_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null medallion, pickup time and drop-off time."""
    return trips.filter(all_not_null(*TAXI_AND_TIMES))


def gap_ms() -> Column:
    """Return the milliseconds from `previous_dropoff` to the pickup."""
    return millis_between("previous_dropoff", "pickup_datetime")


def is_wait(max_wait: timedelta = MAX_WAIT) -> Column:
    """Check whether `idle_ms` is between 0 and `max_wait`, which excludes overlaps and breaks."""
    return F.col("idle_ms").between(0, to_millis(max_wait))


def gaps_to_previous_trip(trips: DataFrame) -> DataFrame:
    """Add `previous_seq` and the `idle_ms` since that trip, dropping each taxi's first trip."""
    timed_trips = filter_timed_trips(trips).select("seq", *TAXI_AND_TIMES)
    paired = previous(
        timed_trips, TAXI, EVENT_ORDER, previous_seq="seq", previous_dropoff=EVENT_TIME
    )
    return paired.filter(all_not_null("previous_seq")).withColumn("idle_ms", gap_ms())


def compute_waits(trips: DataFrame) -> DataFrame:
    """Return the wait before each trip as `idle_ms`, with that trip's event time."""
    return (
        gaps_to_previous_trip(trips).filter(is_wait()).select(*EVENT_ORDER, "idle_ms")
    )


def idle_gaps(trips: DataFrame) -> DataFrame:
    """Return each pair of a taxi's consecutive trips and their gap, with no limit on its length."""
    return gaps_to_previous_trip(trips).selectExpr(
        "previous_seq AS first_seq", "seq AS next_seq", "medallion", "idle_ms"
    )


def mean_wait_alerts(
    fleet_waits: DataFrame,
    order: Sequence[str],
    threshold: timedelta,
    prior_wait_ms: int = 0,
    prior_wait_count: int = 0,
) -> DataFrame:
    """Emit an alert for each wait after which the fleet's running mean exceeds `threshold`."""
    running_totals = running(fleet_waits, [], order, waited=total("idle_ms"), n=count())
    mean = (F.col("waited") + prior_wait_ms) / (F.col("n") + prior_wait_count)
    return running_totals.filter(mean > to_millis(threshold)).select(
        "seq", mean.alias("mean_idle_time")
    )


def idle_mean_alerts(
    trips: DataFrame, threshold: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Emit an alert whenever the fleet's cumulative mean wait exceeds `threshold`."""
    return mean_wait_alerts(materialize(compute_waits(trips)), EVENT_ORDER, threshold)


def idle_alert_episodes(
    trips: DataFrame,
    threshold: timedelta = QUARTER_HOUR,
    window: timedelta = HOUR,
    slide: timedelta = MINUTE,
) -> DataFrame:
    """Group consecutive hopping windows whose fleet mean wait exceeds `threshold` into episodes."""
    sums = aggregate_hopping_windows(
        compute_waits(trips),
        EVENT_TIME,
        window,
        slide,
        [],
        waited=total("idle_ms"),
        n=count(),
    )
    alerts = materialize(
        sums.filter(F.col("waited") > F.col("n") * to_millis(threshold))
    )
    # Gaps and islands: window start minus row number * slide is constant for consecutive windows.
    episode_key = F.col(WINDOW_START) - F.col("nth") * slide
    return (
        running(alerts, [], [WINDOW_START], nth=count())
        .groupBy(episode_key.alias("episode"))
        .agg(
            F.min(WINDOW_START).alias("first_window_start"),
            F.max(WINDOW_START).alias("last_window_start"),
            F.count("*").alias("n_windows"),
            F.max(F.col("waited") / F.col("n")).alias("peak_mean_idle_ms"),
        )
        .drop("episode")
    )


def _epoch_ms(time_column: str) -> Column:
    """Convert a timestamp to epoch milliseconds, as a decimal so that sums do not overflow."""
    return F.unix_millis(time_column).cast("decimal(16, 0)")


def add_recent_gap_sums(
    timed_trips: DataFrame,
    order: Sequence[str],
    within: timedelta,
    is_new: Column | None = None,
) -> DataFrame:
    """Add `idle_ms`: the sum of a trip's gaps to its taxi's trips less than `within` earlier.

    The sum is computed as count * pickup - sum(drop-offs) over the earlier trips, which avoids a
    self-join. If `is_new` is given, only pairs with at least one new trip are summed.
    """
    pickup = _epoch_ms("pickup_datetime")
    dropoff = _epoch_ms(EVENT_TIME)
    sums = {"n": F.lit(1), "dropoffs": dropoff}
    idle_ms = (F.col("n") - 1) * pickup - (F.col("dropoffs") - dropoff)
    if is_new is not None:
        sums |= {
            "n_new": is_new.cast("int"),
            "new_dropoffs": is_new.cast("int") * dropoff,
        }
        idle_ms = F.when(is_new, idle_ms).otherwise(
            F.col("n_new") * pickup - F.col("new_dropoffs")
        )
    return (
        add_trailing_sums(timed_trips, TAXI, order, within, **sums)
        .withColumn("idle_ms", idle_ms)
        .drop(*sums)
    )


def summed_gap_alerts(
    gaps: DataFrame,
    time_column: str,
    window: timedelta,
    slide: timedelta,
    threshold: timedelta,
) -> DataFrame:
    """Emit an alert `message` for each hopping window whose total `idle_ms` reaches `threshold`.

    Totals grow quadratically with a medallion's trip count, so they are 38-digit decimals.
    """
    return (
        aggregate_hopping_windows(
            gaps, time_column, window, slide, [], idle_ms=total("idle_ms")
        )
        .filter(F.col("idle_ms") >= to_millis(threshold))
        .select(
            WINDOW_START,
            F.col("idle_ms").cast("decimal(38)").alias("idle_ms"),
            text.format_idle_alert("idle_ms", threshold).alias("message"),
        )
    )


def idle_sum_alerts(
    trips: DataFrame,
    threshold: timedelta = IDLE_SUM_THRESHOLD,
    window: timedelta = HOUR,
    slide: timedelta = MINUTE,
    consecutive_only: bool = False,
) -> DataFrame:
    """Alert on the summed gaps between all of a taxi's trips that end less than `window` apart.

    Time spent on intervening trips therefore counts as idle, unless `consecutive_only` is set.
    """
    if consecutive_only:
        is_recent = F.col("previous_dropoff") > F.col(EVENT_TIME) - window
        gaps = gaps_to_previous_trip(trips).filter(is_recent)
    else:
        timed_trips = filter_timed_trips(trips).select("seq", *TAXI_AND_TIMES)
        gaps = add_recent_gap_sums(timed_trips, EVENT_ORDER, window)
    return summed_gap_alerts(gaps, EVENT_TIME, window, slide, threshold)


def trip_pairs_within(trips: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """For each trip, summarize the same taxi's trips that end less than `within` later.

    The result has their count, the `seq` of the last one and the sum of the gaps to them.
    """
    timed_trips = filter_timed_trips(trips).select("seq", *TAXI_AND_TIMES)
    leading_sums = add_leading_sums(
        timed_trips,
        TAXI,
        EVENT_ORDER,
        within,
        n_pairs=F.lit(1),
        pickups=_epoch_ms("pickup_datetime"),
    )
    idle_ms = F.col("pickups") - F.col("n_pairs") * _epoch_ms(EVENT_TIME)
    return leading_sums.filter("n_pairs > 0").select(
        F.col("seq").alias("first_seq"),
        "medallion",
        "n_pairs",
        F.col("last.seq").alias("last_seq"),
        idle_ms.try_cast("long").alias("idle_ms"),
    )


def taxi_shifts(trips: DataFrame, max_wait: timedelta = MAX_WAIT) -> DataFrame:
    """Sessionize each taxi's trips into shifts, split on gaps over `max_wait`, not at midnight."""
    revenue = F.zeroifnull(to_cents("fare_amount")) + F.zeroifnull(
        to_cents("tip_amount")
    )
    timed_trips = filter_timed_trips(trips).select(
        "seq", *TAXI_AND_TIMES, revenue.alias("earned")
    )
    gap, max_wait_ms = gap_ms(), to_millis(max_wait)
    shifts = sessionize(
        timed_trips,
        TAXI,
        EVENT_ORDER,
        {"previous_dropoff": EVENT_TIME},
        gap.isNull() | (gap > max_wait_ms),
        shift_start=min_aggregate("pickup_datetime"),
        shift_end=max_aggregate(EVENT_TIME),
        n_trips=count(),
        idle_ms=total(F.when(gap.between(0, max_wait_ms), gap).otherwise(0)),
        earned=total("earned"),
    )
    return shifts.select(
        F.col("first.seq").alias("first_seq"),
        "medallion",
        "shift_start",
        "shift_end",
        "n_trips",
        "idle_ms",
        to_dollars("earned").alias("takings"),
    )
