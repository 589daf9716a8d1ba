"""Hourly pickup forecasts for each high-demand 500 m grid cell.

A cell's baseline is its share of citywide demand for that hour and day type (weekday or weekend).
It is then adjusted by the cell's hourly profile, shrunk towards the baseline when counts are low.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.grid import CELL_COLUMNS, COARSE_GRID
from farelane.functions.times import HOUR, floor_time
from farelane.scratch import materialize_and_measure

# Expected pickup count at which the cell and citywide hourly profiles get equal weight.
_PRIOR_PICKUPS = 10

_SEASONAL_FEATURES = {"hour": "hour(hour_start)", "weekend": "weekday(hour_start) >= 5"}


def _with_seasonal_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.expr(expr) for name, expr in _SEASONAL_FEATURES.items()}
    )


def cell_demand_forecast(
    trips: DataFrame,
    start: datetime,
    training_period: timedelta = timedelta(days=14),
    horizon: timedelta = timedelta(days=7),
    min_pickups: int = 50,
) -> DataFrame:
    """Return the hourly `forecast` and `actual_pickups` from `start`, which must be on the hour.

    Only pickups in the `training_period` before `start` are used for training, and a cell needs at
    least `min_pickups` of them. Pickups within the grid count regardless of dropoff location.
    """
    cell_cols = [
        index.try_cast("int").alias(name)
        for index, name in zip(COARSE_GRID.indexes(), CELL_COLUMNS)
    ]
    pickup_time = F.col("pickup_datetime")
    is_training = F.col("hour_start") < start
    counts, city_metrics = materialize_and_measure(
        trips.filter(
            (pickup_time >= start - training_period) & (pickup_time < start + horizon)
        )
        .select(*cell_cols, floor_time(pickup_time, HOUR).alias("hour_start"))
        .filter(
            " AND ".join(
                f"{name} BETWEEN 1 AND {COARSE_GRID.size}" for name in CELL_COLUMNS
            )
        )
        .groupBy(*CELL_COLUMNS, "hour_start")
        .agg(F.count("*").alias("pickups")),
        pickups=F.sum(F.when(is_training, F.col("pickups"))),
    )
    history = _with_seasonal_features(counts.filter(is_training))

    training_hours = trips.sparkSession.range(training_period // HOUR).select(
        (F.lit(start - training_period) + F.col("id") * HOUR).alias("hour_start")
    )
    city_rates = (
        history.unionByName(
            _with_seasonal_features(training_hours), allowMissingColumns=True
        )
        .groupBy(*_SEASONAL_FEATURES)
        .agg(
            F.expr("zeroifnull(sum(pickups)) / count_if(pickups IS NULL) AS city_rate")
        )
    )
    # Aggregation leaves at most 24 rows per cell and 48 citywide rates.
    cell_profiles = (
        history.groupBy(*CELL_COLUMNS, "hour")
        .agg(F.sum("pickups").alias("seen"))
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("seen").alias("all_day"),
            F.map_from_entries(F.collect_list(F.struct("hour", "seen"))).alias("seen"),
        )
        .filter(F.col("all_day") >= min_pickups)
    )
    city_profile = history.groupBy("hour").agg(F.sum("pickups").alias("city_seen"))
    cell_share = F.col("all_day") / (city_metrics["pickups"] or 1)
    observed = F.zeroifnull(F.try_element_at("seen", "hour"))
    expected = cell_share * F.col("city_seen")
    forecast = (
        cell_share
        * F.col("city_rate")
        * (observed + _PRIOR_PICKUPS)
        / (expected + _PRIOR_PICKUPS)
    )
    forecast_hours = F.sequence(
        F.lit(start), F.lit(start + horizon - HOUR), F.lit(HOUR)
    )
    return (
        _with_seasonal_features(
            cell_profiles.withColumn("hour_start", F.explode(forecast_hours))
        )
        .join(
            F.broadcast(city_rates.join(city_profile, "hour")),
            list(_SEASONAL_FEATURES),
            "left",
        )
        .select(*CELL_COLUMNS, "hour_start", F.zeroifnull(forecast).alias("forecast"))
        .join(counts, [*CELL_COLUMNS, "hour_start"], "left")
        .select(
            *CELL_COLUMNS,
            "hour_start",
            F.zeroifnull("pickups").alias("actual_pickups"),
            "forecast",
        )
    )
