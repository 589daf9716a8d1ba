"""Profitability of 250 m cells: mean revenue of short trips from a cell, per empty taxi in it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.grid import (
    CELL_COLUMNS,
    FINE_GRID,
    ROUTE_COLUMNS,
    START_CELL_COLUMNS,
    alias_cell_columns,
    map_trips_to_grid,
)
from farelane.functions.money import is_valid_amount, revenue_cents
from farelane.functions.numbers import all_finite, fraction_sort_key, all_not_null
from farelane.functions.times import HALF_HOUR, QUARTER_HOUR
from farelane.operators.joins import interval_join
from farelane.operators.ranking import RANK, top_k
from farelane.operators.running import (
    MergeableAggregate,
    count,
    previous,
    running,
    total,
)
from farelane.operators.windows import (
    WINDOW_START,
    add_trailing_sums,
    aggregate_tumbling_windows,
)
from farelane.plans.idle import filter_timed_trips
from farelane.schema import EVENT_ORDER, EVENT_TIME, TAXI, TAXI_AND_TIMES
from farelane.scratch import materialize

SHORT_TRIP_THRESHOLD = QUARTER_HOUR
EMPTY_TAXI_THRESHOLD = QUARTER_HOUR

PREVIOUS_DROPOFF_COLUMNS = {
    "previous_dropoff": EVENT_TIME,
    "previous_x": "ending_cell_x",
    "previous_y": "ending_cell_y",
}


def is_short_fare() -> Column:
    """Check whether a trip's revenue counts towards its pickup cell. Refunds are included."""
    is_short = F.col("trip_time_in_secs") <= SHORT_TRIP_THRESHOLD.total_seconds()
    return (
        is_short
        & all_finite("trip_time_in_secs")
        & is_valid_amount("fare_amount", "tip_amount")
    )


def select_short_fares(trips: DataFrame) -> DataFrame:
    """Select each short trip's pickup cell and `takings` in cents, even if its medallion is null."""
    short_trips = map_trips_to_grid(
        trips.filter(all_not_null(EVENT_TIME) & is_short_fare()), FINE_GRID
    )
    return short_trips.select(
        *EVENT_ORDER,
        *alias_cell_columns(START_CELL_COLUMNS),
        revenue_cents().alias("takings"),
    )


def gridded_trips(trips: DataFrame) -> DataFrame:
    """Map trips with a medallion and both timestamps to the fine grid.

    `takings` is null except for short trips.
    """
    revenue = F.when(is_short_fare(), revenue_cents()).alias("takings")
    return map_trips_to_grid(filter_timed_trips(trips), FINE_GRID).select(
        "seq", *TAXI_AND_TIMES, *ROUTE_COLUMNS, revenue
    )


def select_gridded_short_fares(gridded: DataFrame) -> DataFrame:
    """Select short fares like `select_short_fares`, but from the output of `gridded_trips`."""
    return gridded.filter(all_not_null("takings")).select(
        *EVENT_ORDER, *alias_cell_columns(START_CELL_COLUMNS), "takings"
    )


def takings_aggregates() -> dict[str, MergeableAggregate]:
    return {"takings": total("takings"), "n_fares": count()}


def to_profit_rows(totals: DataFrame) -> DataFrame:
    """Convert the `takings_aggregates` totals to `profit`, the mean revenue in dollars."""
    return totals.selectExpr(
        *EVENT_ORDER, *CELL_COLUMNS, "takings / (100D * n_fares) AS profit"
    )


def select_empty_taxi_events(paired: DataFrame) -> DataFrame:
    """Emit an event in the previous drop-off cell for each trip that follows a long wait.

    `paired` must include `PREVIOUS_DROPOFF_COLUMNS`. An empty taxi is only detected once it has
    completed its next trip.
    """
    is_long_wait = (
        F.col("pickup_datetime") > F.col("previous_dropoff") + EMPTY_TAXI_THRESHOLD
    )
    return paired.filter(is_long_wait).select(
        *EVENT_ORDER, *alias_cell_columns(("previous_x", "previous_y"))
    )


def join_profitability(
    profits: DataFrame, empty_counts: DataFrame, within: timedelta, *extra_keys: str
) -> DataFrame:
    """Divide each profit row by each empty-taxi count in its cell less than `within` apart.

    `extra_keys` are additional join keys for the interval join.
    """
    left = profits.withColumnsRenamed({"seq": "profit_seq", EVENT_TIME: "profit_at"})
    right = empty_counts.withColumnsRenamed(
        {"seq": "empty_seq", EVENT_TIME: "empty_at"}
    )
    join_keys = (*CELL_COLUMNS, *extra_keys)
    return interval_join(
        left, right, join_keys, "profit_at", "empty_at", within
    ).selectExpr(
        "profit_seq",
        "empty_seq",
        *CELL_COLUMNS,
        "profit / empty_taxis AS profitability",
    )


def _profit_rows(fares: DataFrame) -> DataFrame:
    return to_profit_rows(
        running(fares, CELL_COLUMNS, EVENT_ORDER, **takings_aggregates())
    )


def _empty_events(gridded: DataFrame) -> DataFrame:
    return select_empty_taxi_events(
        previous(gridded, TAXI, EVENT_ORDER, **PREVIOUS_DROPOFF_COLUMNS)
    )


def _count_empty_taxis(gridded: DataFrame, window: timedelta) -> DataFrame:
    events = materialize(_empty_events(gridded))
    return add_trailing_sums(
        events, CELL_COLUMNS, EVENT_ORDER, window, empty_taxis=F.lit(1)
    )


def area_profit(trips: DataFrame) -> DataFrame:
    """For each short trip, compute the running mean revenue of short trips from its cell."""
    return _profit_rows(select_short_fares(trips)).drop(EVENT_TIME)


def empty_taxis(trips: DataFrame, window: timedelta = HALF_HOUR) -> DataFrame:
    """For each empty-taxi event, count its cell's events over the trailing `window`."""
    return _count_empty_taxis(gridded_trips(trips), window).drop(EVENT_TIME)


def area_profitability(
    trips: DataFrame, window: timedelta = HALF_HOUR, within: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Divide each cell's mean revenue by its empty-taxi counts less than `within` apart.

    Intermediate results are registered for later queries as the temporary views `gridded_trips`,
    `profit_rows` and `empty_rows`. The output grows quadratically with a cell's trip count;
    `top_profitable_areas` is an alternative whose output grows linearly.
    """
    gridded = gridded_trips(trips)
    profits = materialize(_profit_rows(select_gridded_short_fares(gridded)))
    empty_counts = materialize(_count_empty_taxis(gridded, window))
    gridded.createOrReplaceTempView("gridded_trips")
    profits.createOrReplaceTempView("profit_rows")
    empty_counts.createOrReplaceTempView("empty_rows")
    return join_profitability(profits, empty_counts, within)


def top_profitable_areas(
    trips: DataFrame, window: timedelta = HALF_HOUR, k: int = 10
) -> DataFrame:
    """Return the top `k` cells in each window by mean revenue per empty taxi."""
    gridded = gridded_trips(trips)
    events = select_gridded_short_fares(gridded).unionByName(
        _empty_events(gridded), allowMissingColumns=True
    )
    cells = aggregate_tumbling_windows(
        events,
        EVENT_TIME,
        window,
        CELL_COLUMNS,
        earned=F.sum("takings"),
        n_fares=F.count("takings"),
        empty_taxis=F.count_if(F.isnull("takings")),
    ).filter("n_fares > 0 AND empty_taxis > 0")
    sort_keys = [*fraction_sort_key("-earned", "n_fares * empty_taxis"), *CELL_COLUMNS]
    return top_k(cells, [WINDOW_START], sort_keys, k).selectExpr(
        WINDOW_START,
        RANK,
        *CELL_COLUMNS,
        "earned / (100D * n_fares) AS profit",
        "empty_taxis",
        "earned / (100D * n_fares * empty_taxis) AS profitability",
    )
