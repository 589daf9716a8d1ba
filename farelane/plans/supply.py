"""Taxi supply metrics: empty taxi locations and wait times until the next fare."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.grid import (
    CELL_COLUMNS,
    END_CELL_COLUMNS,
    FINE_GRID,
    ROUTE_COLUMNS,
    START_CELL_COLUMNS,
    alias_cell_columns,
    map_trips_to_grid,
)
from farelane.functions.numbers import fraction_sort_key, all_not_null
from farelane.functions.times import HALF_HOUR, QUARTER_HOUR, floor_time, millis_between
from farelane.operators.patterns import count_nearby_points, not_followed_by
from farelane.operators.quantiles import compute_median_bounds
from farelane.operators.ranking import RANK, top_k
from farelane.operators.running import add_lead_columns, previous
from farelane.operators.windows import WINDOW_START, aggregate_tumbling_windows
from farelane.plans.idle import gap_ms, is_wait, filter_timed_trips
from farelane.plans.profit import PREVIOUS_DROPOFF_COLUMNS, select_short_fares
from farelane.schema import EVENT_ORDER, EVENT_TIME, TAXI, TAXI_AND_TIMES
from farelane.scratch import materialize


def rehire_waits(trips: DataFrame, timeout: timedelta) -> DataFrame:
    """Map trips to the fine grid and add the `deadline` for a new fare from the drop-off cell."""
    grid_trips = map_trips_to_grid(
        trips.filter(all_not_null("medallion", EVENT_TIME)), FINE_GRID
    )
    deadline = (F.col(EVENT_TIME) + timeout).alias("deadline")
    return grid_trips.select(*EVENT_ORDER, "medallion", *ROUTE_COLUMNS, deadline)


def filter_unmatched_waits(
    waits: DataFrame, order_columns: Sequence[str], reported_at: Column
) -> DataFrame:
    """Return the `rehire_waits` rows with no matching trip reported by the deadline.

    A match is a later trip by the same taxi that starts in the drop-off cell.
    """
    dropoff_keys = (*TAXI, *END_CELL_COLUMNS)
    pickup_keys = (*TAXI, *START_CELL_COLUMNS)
    return not_followed_by(
        waits, order_columns, dropoff_keys, pickup_keys, "deadline", reported_at
    )


def select_overdue_alerts(waits: DataFrame, as_of_time: Column) -> DataFrame:
    """Return alerts for waits whose deadline is strictly before `as_of_time`."""
    overdue_waits = waits.filter(F.col("deadline") < as_of_time)
    return overdue_waits.select(
        "seq", "medallion", *alias_cell_columns(END_CELL_COLUMNS), "deadline"
    )


def unrehired_taxis(trips: DataFrame, timeout: timedelta = QUARTER_HOUR) -> DataFrame:
    """Find drop-offs after which the taxi completed no trip from that 250 m cell within `timeout`.

    Drop-offs whose deadline is at or after the latest event time are still pending and excluded.
    """
    waits = rehire_waits(trips, timeout)
    max_event_time = waits.agg(F.max(EVENT_TIME)).scalar()
    return select_overdue_alerts(
        filter_unmatched_waits(waits, EVENT_ORDER, F.col(EVENT_TIME)), max_event_time
    )


def empty_taxi_snapshots(
    trips: DataFrame, interval: timedelta = QUARTER_HOUR, ttl: timedelta = HALF_HOUR
) -> DataFrame:
    """Count empty taxis per 250 m cell at every multiple of `interval`.

    A taxi counts as empty in its last drop-off cell until its next pickup, for at most `ttl`.
    """
    dropoffs = map_trips_to_grid(filter_timed_trips(trips), FINE_GRID).select(
        *EVENT_ORDER,
        "medallion",
        *alias_cell_columns(END_CELL_COLUMNS),
        F.least("pickup_datetime", EVENT_TIME).alias("busy_from"),
    )
    dropoff_at = F.col(EVENT_TIME)
    snapshot_at = F.col("snapshot_at")
    candidate_snapshots = F.sequence(
        floor_time(EVENT_TIME, interval), dropoff_at + ttl, F.lit(interval)
    )
    return (
        add_lead_columns(dropoffs, TAXI, EVENT_ORDER, busy_again="busy_from")
        .withColumn("snapshot_at", F.explode(candidate_snapshots))
        .filter(
            (snapshot_at >= dropoff_at)
            & (snapshot_at < F.least("busy_again", dropoff_at + ttl))
        )
        .groupBy("snapshot_at", *CELL_COLUMNS)
        .agg(F.count("*").alias("empty_taxis"))
    )


def best_cells_to_wait(
    trips: DataFrame, interval: timedelta = QUARTER_HOUR, k: int = 10
) -> DataFrame:
    """Return the top `k` 250 m cells by median revenue per empty taxi at each snapshot.

    The median covers short trips from the cell that ended since the previous snapshot. Unlike
    `top_profitable_areas`, this is robust to outliers and counts the taxis that are empty at
    snapshot time rather than those identified retrospectively.
    """
    snapshot_at = floor_time(EVENT_TIME, interval) + interval
    fares = select_short_fares(trips).withColumn("snapshot_at", snapshot_at)
    keys = ["snapshot_at", *CELL_COLUMNS]
    cell_stats = compute_median_bounds(fares, keys, "takings").join(
        empty_taxi_snapshots(trips, interval), keys
    )
    sort_keys = [*fraction_sort_key("-(lower + upper)", "empty_taxis"), *CELL_COLUMNS]
    return top_k(cell_stats, ["snapshot_at"], sort_keys, k).selectExpr(
        "snapshot_at",
        RANK,
        *CELL_COLUMNS,
        "(lower + upper) / 200D AS median_takings",
        "empty_taxis",
        "(lower + upper) / (200D * empty_taxis) AS profitability",
    )


def empty_moves(trips: DataFrame) -> DataFrame:
    """Compute the count, share and mean idle time of moves between fares per 500 m cell pair."""
    grid_trips = map_trips_to_grid(filter_timed_trips(trips)).select(
        "seq", *TAXI_AND_TIMES, *ROUTE_COLUMNS
    )
    endpoint_columns = dict(
        from_x="previous_x",
        from_y="previous_y",
        to_x="start_cell_x",
        to_y="start_cell_y",
    )
    # After aggregation, each window partition has at most one row per destination cell.
    origin_window = Window.partitionBy("from_x", "from_y")
    return (
        previous(grid_trips, TAXI, EVENT_ORDER, **PREVIOUS_DROPOFF_COLUMNS)
        .withColumn("idle_ms", gap_ms())
        .filter(is_wait())
        .groupBy(
            *(F.col(source).alias(name) for name, source in endpoint_columns.items())
        )
        .agg(
            F.count("*").alias("n_moves"),
            (F.sum("idle_ms") / F.count("*")).alias("mean_idle_ms"),
        )
        .withColumn("share", F.col("n_moves") / F.sum("n_moves").over(origin_window))
    )


def cell_flow_balance(trips: DataFrame, window: timedelta = HALF_HOUR) -> DataFrame:
    """Count pickups and drop-offs per 500 m cell and window, with the cumulative net inflow."""
    trip_endpoints = map_trips_to_grid(
        trips.filter(all_not_null("pickup_datetime", EVENT_TIME))
    ).selectExpr(
        "stack(2, true, pickup_datetime, start_cell_x, start_cell_y,"
        " false, dropoff_datetime, ending_cell_x, ending_cell_y) AS (is_pickup, at, cell_x, cell_y)"
    )
    is_pickup = F.col("is_pickup")
    flows = aggregate_tumbling_windows(
        trip_endpoints,
        "at",
        window,
        CELL_COLUMNS,
        n_pickups=F.count_if(is_pickup),
        n_dropoffs=F.count_if(~is_pickup),
    )
    # Aggregation leaves one row per cell and time window, which limits skew from busy cells.
    cumulative_window = Window.partitionBy(*CELL_COLUMNS).orderBy(WINDOW_START)
    return flows.withColumn(
        "balance", F.expr("sum(n_dropoffs - n_pickups)").over(cumulative_window)
    )


def pickups_near_dropoffs(
    trips: DataFrame, tolerance: timedelta = QUARTER_HOUR
) -> DataFrame:
    """For each drop-off, count other taxis' pickups in the same 250 m cell within `tolerance`.

    `n_before` and `n_after` are the cell's pickup counts minus the taxi's own. `wait_ms` is the
    time until the next pickup in the cell by a different taxi.
    """
    grid_trips = map_trips_to_grid(filter_timed_trips(trips), FINE_GRID)
    dropoffs = grid_trips.select(
        "seq",
        *TAXI,
        *alias_cell_columns(END_CELL_COLUMNS),
        F.col(EVENT_TIME).alias("at"),
    )
    pickups = grid_trips.select(
        "seq",
        *TAXI,
        *alias_cell_columns(START_CELL_COLUMNS),
        F.col("pickup_datetime").alias("at"),
    )
    order_columns = ("at", "seq")

    weighted_pickups = pickups.withColumn("weight", F.lit(1))
    own_counts = count_nearby_points(
        dropoffs, weighted_pickups, (*TAXI, *CELL_COLUMNS), order_columns, tolerance
    )
    own_counts = own_counts.withColumnsRenamed(
        {"n_before": "own_before", "n_after": "own_after"}
    )

    # Null the medallion to reduce row size when the taxi has no later pickup of its own to exclude.
    own_counts = own_counts.withColumn(
        "medallion", F.expr("IF(own_after > 0, medallion, NULL)")
    )
    pickup_counts = count_nearby_points(
        materialize(own_counts),
        weighted_pickups,
        CELL_COLUMNS,
        order_columns,
        tolerance,
        unlike="medallion",
    )
    other_pickups_after = F.col("n_after") - F.col("own_after")
    return pickup_counts.select(
        "seq",
        *CELL_COLUMNS,
        (F.col("n_before") - F.col("own_before")).alias("n_before"),
        other_pickups_after.alias("n_after"),
        F.when(other_pickups_after > 0, millis_between("at", "next_unlike")).alias(
            "wait_ms"
        ),
    )
