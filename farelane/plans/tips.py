"""Tip aggregations and rankings by taxi, cell and route. Negative tips are included."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions import text
from farelane.functions.grid import (
    ROUTE_COLUMNS,
    START_CELL_COLUMNS,
    map_trips_to_grid,
    with_route_key,
)
from farelane.functions.money import to_cents, to_dollars, is_valid_amount
from farelane.functions.numbers import all_finite, all_not_null
from farelane.functions.times import DAY, FIVE_MINUTES, HALF_HOUR
from farelane.operators.ranking import (
    RANK,
    best,
    descending_key,
    add_global_rank,
    top_k,
)
from farelane.operators.running import (
    count,
    max_aggregate,
    min_aggregate,
    running,
    total,
)
from farelane.operators.windows import WINDOW_START, aggregate_tumbling_windows
from farelane.schema import EVENT_ORDER, EVENT_TIME
from farelane.scratch import materialize, materialize_and_measure


def taxi_tip_cents(
    trips: DataFrame,
    window: timedelta,
    offset: timedelta = timedelta(0),
    time: str = EVENT_TIME,
) -> DataFrame:
    """Sum tips into `tip_cents` per window and taxi, including trips outside the grid.

    Supports batch and streaming input.
    """
    valid_trips = trips.filter(
        all_not_null("medallion", time) & is_valid_amount("tip_amount")
    )
    total_tip_cents = F.sum(to_cents("tip_amount"))
    return aggregate_tumbling_windows(
        valid_trips, time, window, ["medallion"], offset, tip_cents=total_tip_cents
    )


def convert_tips_to_dollars(totals: DataFrame) -> DataFrame:
    """Replace `tip_cents` with `tips` in dollars."""
    return totals.withColumn("tips", to_dollars("tip_cents")).drop("tip_cents")


def winners(totals: DataFrame) -> DataFrame:
    """Return the `taxi_tip_cents` row with the highest tip total in each window."""
    return best(totals, [WINDOW_START], [descending_key("tip_cents"), "medallion"])


def daily_tips(trips: DataFrame, day_starts_at: timedelta = timedelta(0)) -> DataFrame:
    """Compute each taxi's total tips per day."""
    return convert_tips_to_dollars(taxi_tip_cents(trips, DAY, day_starts_at))


def best_tipped_taxi(trips: DataFrame, window: timedelta = HALF_HOUR) -> DataFrame:
    """Return the taxi with the highest tip total in each window."""
    return convert_tips_to_dollars(winners(taxi_tip_cents(trips, window)))


def report_entries(best_taxis: DataFrame, window: timedelta = HALF_HOUR) -> DataFrame:
    """Format each `best_tipped_taxi` row as a `report_line` with its `window_label`."""
    return best_taxis.select(
        WINDOW_START,
        F.lit(1).alias(RANK),
        text.format_result_line("medallion", "tips").alias("report_line"),
        text.format_window_label(window).alias("window_label"),
    )


def best_daily_tips(
    trips: DataFrame, day_starts_at: timedelta = timedelta(0)
) -> DataFrame:
    """Return each day's best-tipped taxi and the highest daily taxi total through that day."""
    daily_top_taxis = materialize(winners(taxi_tip_cents(trips, DAY, day_starts_at)))
    ranking_struct = F.struct(
        descending_key("tip_cents"), "medallion", WINDOW_START, "tip_cents"
    )
    return running(
        daily_top_taxis, [], [WINDOW_START], record=min_aggregate(ranking_struct)
    ).select(
        WINDOW_START,
        "medallion",
        to_dollars("tip_cents").alias("tips"),
        F.col("record.window_start").alias("record_start"),
        F.col("record.medallion").alias("record_medallion"),
        to_dollars("record.tip_cents").alias("record_tips"),
    )


def select_cell_tips(trips: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Select the ordering columns, pickup cell and tip of each trip on the grid."""
    valid_trips = trips.filter(all_not_null(*order_columns) & all_finite("tip_amount"))
    return map_trips_to_grid(valid_trips).select(
        *order_columns, *START_CELL_COLUMNS, "tip_amount"
    )


def cell_tip_records(trips: DataFrame) -> DataFrame:
    """For each trip, compute the running maximum tip in its pickup cell."""
    tips = select_cell_tips(trips, EVENT_ORDER)
    max_tips = running(
        tips, START_CELL_COLUMNS, EVENT_ORDER, max_tip=max_aggregate("tip_amount")
    )
    return max_tips.select("seq", *START_CELL_COLUMNS, "max_tip")


def top_tip_cells(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` pickup cells by running maximum tip as of the end of each day.

    A running maximum never decreases, so a tip outranked by `k` other cells on the same day can
    never reach the top `k`. This leaves at most `k` candidates per day, each valid until a higher
    tip in the same cell supersedes it.
    """
    earliest_max_tip = F.min(
        F.struct(descending_key("tip_amount"), *EVENT_ORDER, "tip_amount")
    )
    daily_max_tips = (
        select_cell_tips(trips, EVENT_ORDER)
        .groupBy(F.to_date(EVENT_TIME).alias("day"), *START_CELL_COLUMNS)
        .agg(earliest_max_tip.alias("top"))
        .selectExpr(
            "day",
            *START_CELL_COLUMNS,
            "top.tip_amount AS max_tip",
            "top.seq AS record_seq",
        )
    )
    sort_keys = [descending_key("max_tip"), *START_CELL_COLUMNS]
    candidates = materialize(top_k(daily_max_tips, ["day"], sort_keys, k))
    indexed_days, metrics = materialize_and_measure(
        running(
            candidates.filter(F.col(RANK) == 1).select("day"), [], ["day"], nth=count()
        ),
        size=F.count("*"),
    )
    cell_window = Window.partitionBy(*START_CELL_COLUMNS).orderBy("nth")
    previous_max_tip = F.max("max_tip").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    active_candidates = (
        candidates.join(indexed_days, "day")
        .withColumn("to_beat", previous_max_tip)
        .filter("to_beat IS NULL OR max_tip > to_beat")
        .withColumn(
            "beaten", F.lead("nth", default=metrics["size"] + 1).over(cell_window)
        )
        .selectExpr(
            *START_CELL_COLUMNS,
            "max_tip",
            "record_seq",
            "explode(sequence(nth, beaten - 1)) nth",
        )
    )
    ranked = top_k(active_candidates.join(indexed_days, "nth"), ["day"], sort_keys, k)
    return ranked.select("day", RANK, *START_CELL_COLUMNS, "max_tip", "record_seq")


def route_tips(trips: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Select the ordering columns, route and `tip_cents` of each trip on the grid."""
    valid_trips = trips.filter(
        all_not_null(*order_columns) & is_valid_amount("tip_amount")
    )
    return map_trips_to_grid(valid_trips).select(
        *order_columns, *ROUTE_COLUMNS, to_cents("tip_amount").alias("tip_cents")
    )


def route_tip_totals(trips: DataFrame) -> DataFrame:
    """For each trip, compute the running total of tips on its route."""
    tips = route_tips(trips, EVENT_ORDER)
    totals = running(tips, ROUTE_COLUMNS, EVENT_ORDER, tip_cents=total("tip_cents"))
    return convert_tips_to_dollars(totals.drop(EVENT_TIME))


def with_route_key_and_tip(trips: DataFrame, strict: bool = False) -> DataFrame:
    """Add `route_key` and `tip`, which is 0 for a trip that fails the lenient bounds check."""
    keyed_trips = with_route_key(trips.filter(all_finite("tip_amount")), strict=strict)
    return keyed_trips.withColumn("tip", F.expr("IF(in_bounds, tip_amount, 0D)"))


def route_tip_max(
    trips: DataFrame, window: timedelta = FIVE_MINUTES, strict: bool = False
) -> DataFrame:
    """Compute the maximum tip per window and `route_key`. Supports batch and streaming input."""
    keyed_trips = with_route_key_and_tip(trips.filter(all_not_null(EVENT_TIME)), strict)
    return aggregate_tumbling_windows(
        keyed_trips, EVENT_TIME, window, ["route_key"], max_tip=F.max("tip")
    )


def route_records(trips: DataFrame, strict: bool = False) -> DataFrame:
    """Compute the all-time `max_tip` per `route_key`. Supports batch and streaming input."""
    return (
        with_route_key_and_tip(trips, strict)
        .groupBy("route_key")
        .agg(F.max("tip").alias("max_tip"))
    )


def rank_max_tips(max_tips: DataFrame) -> DataFrame:
    """Add each route's global `rank` by descending `max_tip`."""
    return add_global_rank(
        materialize(max_tips), [descending_key("max_tip"), "route_key"]
    )


def tip_hall_of_fame(trips: DataFrame, strict: bool = False) -> DataFrame:
    """Rank all routes by their all-time maximum tip."""
    return rank_max_tips(route_records(trips, strict))
