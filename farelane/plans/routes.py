"""Route counts and rankings. A route is an ordered pair of 500 m cells, which may be the same."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions import text
from farelane.functions.grid import ROUTE_COLUMNS, map_trips_to_grid, with_route_key
from farelane.functions.numbers import all_not_null
from farelane.functions.times import FIVE_MINUTES, HALF_HOUR
from farelane.operators.ranking import RANK, descending_key, global_top_k, top_k
from farelane.operators.running import total
from farelane.operators.windows import (
    WINDOW_START,
    aggregate_hopping_windows,
    add_trailing_sums,
    aggregate_tumbling_windows,
)
from farelane.schema import EVENT_ORDER, EVENT_TIME
from farelane.scratch import materialize


def select_timed_routes(trips: DataFrame) -> DataFrame:
    """Select the `seq`, drop-off time and route of each trip on the grid."""
    return map_trips_to_grid(trips.filter(all_not_null(EVENT_TIME))).select(
        "seq", EVENT_TIME, *ROUTE_COLUMNS
    )


def route_counts(
    trips: DataFrame, window: timedelta = HALF_HOUR, time_column: str = EVENT_TIME
) -> DataFrame:
    """Count trips per tumbling window and route. Supports batch and streaming input."""
    return aggregate_tumbling_windows(
        map_trips_to_grid(trips.filter(all_not_null(time_column))),
        time_column,
        window,
        ROUTE_COLUMNS,
        n_trips=F.count("*"),
    )


def hopping_route_counts(
    trips: DataFrame,
    window: timedelta = HALF_HOUR,
    slide: timedelta = FIVE_MINUTES,
    strict: bool = False,
) -> DataFrame:
    """Count trips per hopping window and `route_key`.

    Trips that fail the lenient bounds check contribute 0 to `n_trips`.
    """
    keyed_trips = with_route_key(trips.filter(all_not_null(EVENT_TIME)), strict=strict)
    in_bounds_count = total(F.col("in_bounds").cast("int"))
    return aggregate_hopping_windows(
        keyed_trips, EVENT_TIME, window, slide, ["route_key"], n_trips=in_bounds_count
    )


def rank_top_routes(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` routes per window by `n_trips`. All other columns identify the route."""
    route_columns = [
        name for name in counts.columns if name not in (WINDOW_START, "n_trips")
    ]
    ranked = top_k(
        counts, [WINDOW_START], [descending_key("n_trips"), *route_columns], k
    )
    return ranked.select(WINDOW_START, RANK, *route_columns, "n_trips")


def top_routes(
    trips: DataFrame, window: timedelta = HALF_HOUR, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent routes per tumbling window."""
    return rank_top_routes(route_counts(trips, window), k)


def top_routes_hopping(
    trips: DataFrame,
    window: timedelta = HALF_HOUR,
    slide: timedelta = FIVE_MINUTES,
    k: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Return the `k` most frequent routes per hopping `window`, advancing by `slide`."""
    return rank_top_routes(hopping_route_counts(trips, window, slide, strict), k)


def top_route_changes(
    trips: DataFrame, window: timedelta = HALF_HOUR, k: int = 10
) -> DataFrame:
    """Return routes that `entered`, `left` or `moved` in the top `k` since the previous window."""
    rankings = materialize(top_routes(trips, window, k))
    last_window = rankings.agg(F.max(WINDOW_START)).scalar()
    new_ranks = rankings.select(
        WINDOW_START, *ROUTE_COLUMNS, F.col(RANK).alias("new_rank")
    )
    old_ranks = rankings.filter(F.col(WINDOW_START) < last_window).select(
        (F.col(WINDOW_START) + window).alias(WINDOW_START),
        *ROUTE_COLUMNS,
        F.col(RANK).alias("old_rank"),
    )
    change_expr = (
        "IF(old_rank IS NULL, 'entered', IF(new_rank IS NULL, 'left', 'moved'))"
    )
    return (
        new_ranks.unionByName(old_ranks, allowMissingColumns=True)
        .groupBy(WINDOW_START, *ROUTE_COLUMNS)
        .agg(F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank"))
        .filter("old_rank IS DISTINCT FROM new_rank")
        .withColumn("change", F.expr(change_expr))
    )


def route_counts_trailing(trips: DataFrame, window: timedelta = HALF_HOUR) -> DataFrame:
    """For each trip, count trips on its route in the trailing `window` ending at its drop-off."""
    return _trailing_counts(trips, window).drop(EVENT_TIME)


def route_leaderboard(
    trips: DataFrame, window: timedelta = HALF_HOUR, k: int = 10
) -> DataFrame:
    """Return the `k` trips with the highest trailing counts. A route may appear more than once."""
    sort_keys = [descending_key("n_trips"), *ROUTE_COLUMNS, *EVENT_ORDER]
    return global_top_k(_trailing_counts(trips, window), sort_keys, k)


def _trailing_counts(trips: DataFrame, window: timedelta) -> DataFrame:
    return add_trailing_sums(
        select_timed_routes(trips), ROUTE_COLUMNS, EVENT_ORDER, window, n_trips=F.lit(1)
    )


def format_report_entries(
    ranking: DataFrame, window: timedelta = HALF_HOUR
) -> DataFrame:
    """Format each row of a `top_routes` ranking as a `report_line` with its `window_label`."""
    return ranking.select(
        WINDOW_START,
        RANK,
        text.format_result_line(text.format_route_label(), "n_trips").alias(
            "report_line"
        ),
        text.format_window_label(window).alias("window_label"),
    )
