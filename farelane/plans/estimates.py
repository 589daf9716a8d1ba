"""Estimates from mergeable sketches, whose size does not grow with the number of trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions.grid import (
    COARSE_GRID,
    ROUTE_COLUMNS,
    START_CELL_COLUMNS,
    map_trips_to_grid,
)
from farelane.functions.numbers import all_not_null
from farelane.operators.running import MergeableAggregate, running
from farelane.plans.idle import compute_waits
from farelane.schema import EVENT_TIME
from farelane.sinks.runs import current_run, new_run

# 2^14 registers give a standard error of 0.8% in at most 8 KB per HyperLogLog (HLL) sketch.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 2_000
_SKETCHES_PER_MERGE = 1_000

_ROUTE_PLACE_VALUES = [
    (COARSE_GRID.size + 1) ** power for power in reversed(range(len(ROUTE_COLUMNS)))
]
_ROUTE_ID_SQL = " + ".join(
    f"{name} * {place_value}L"
    for name, place_value in zip(ROUTE_COLUMNS, _ROUTE_PLACE_VALUES)
)


def _by_day(trips: DataFrame) -> DataFrame:
    return map_trips_to_grid(trips.filter(all_not_null(EVENT_TIME))).withColumn(
        "day", F.to_date(EVENT_TIME)
    )


def approx_cell_taxis(trips: DataFrame) -> DataFrame:
    """Estimate the number of distinct taxis per 500 m pickup cell and day."""
    # Hash the medallion because the sketch ignores empty strings.
    medallion_hash = F.when(all_not_null("medallion"), F.xxhash64("medallion"))
    return (
        _by_day(trips)
        .groupBy("day", *START_CELL_COLUMNS)
        .agg(
            F.count("*").alias("n_trips"),
            F.hll_sketch_estimate(F.hll_sketch_agg(medallion_hash, _HLL_BITS)).alias(
                "approx_taxis"
            ),
        )
    )


def approx_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all routes with at least `min_share` of the trips, and none with under half of that.

    The frequent-items sketch overcounts by less than a quarter of `min_share` of the trips, and
    never undercounts. One sketch is built per input partition, and they are merged in two stages.
    """
    max_items_tracked = math.ceil(12 / min_share)
    k = math.ceil(2 / min_share)
    route_exprs = (
        f"CAST(item DIV {place_value} % {COARSE_GRID.size + 1} AS INT) AS {name}"
        for name, place_value in zip(ROUTE_COLUMNS, _ROUTE_PLACE_VALUES)
    )
    return (
        map_trips_to_grid(trips)
        .withColumn("route", F.expr(_ROUTE_ID_SQL))
        .selectExpr("route", f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS part")
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {max_items_tracked}) AS sketch"),
            F.expr("count(*) n"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(n) AS n"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {k}))", "n")
        .filter(F.col("count") >= 0.9 * min_share * F.col("n"))
        .selectExpr(*route_exprs, "count AS approx_trips", "n AS total_trips")
    )


def approx_idle_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile wait before a trip, by its drop-off hour."""
    quantiles = F.percentile_approx("idle_ms", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        compute_waits(trips)
        .groupBy(F.hour(EVENT_TIME).alias("hour_of_day"))
        .agg(F.count("*").alias("n_gaps"), quantiles.alias("at"))
        .selectExpr(
            "hour_of_day", "n_gaps", "at[0] p50_ms", "at[1] p90_ms", "at[2] p99_ms"
        )
    )


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Aggregate trips by day into `n_trips` and an HLL `sketch` of their routes."""
    sketch = F.hll_sketch_agg(F.expr(_ROUTE_ID_SQL), _HLL_BITS)
    return (
        _by_day(trips)
        .groupBy("day")
        .agg(F.count("*").alias("n_trips"), sketch.alias("sketch"))
    )


def estimate_distinct_routes(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct routes from the daily sketches."""
    weekly_sketches = (
        daily_sketches.selectExpr(
            f"explode(sequence(day, day + {window_days - 1})) AS day", "sketch"
        )
        .groupBy("day")
        .agg(F.hll_union_agg("sketch").alias("week"))
    )
    sketch_union = MergeableAggregate(F.col("sketch"), F.hll_union_agg, F.hll_union)
    return (
        running(daily_sketches, [], ["day"], ever=sketch_union)
        .join(weekly_sketches, "day")
        .select(
            "day",
            "n_trips",
            F.hll_sketch_estimate("sketch").alias("routes_day"),
            F.hll_sketch_estimate("week").alias("routes_week"),
            F.hll_sketch_estimate("ever").alias("routes_ever"),
        )
    )


def approx_weekly_routes(trips: DataFrame, output: str) -> DataFrame:
    """Write daily sketches to `output` and run `estimate_distinct_routes` on the stored table."""
    folder = Folder(trips.sparkSession, output)
    daily_sketches = build_daily_route_sketches(trips)
    with new_run(folder) as run:
        daily_sketches.write.parquet((run / "summaries").path)
    return estimate_distinct_routes(
        (current_run(folder) / "summaries").read(daily_sketches.schema)
    )
