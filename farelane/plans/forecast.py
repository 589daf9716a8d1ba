"""Regression models that predict a trip's tip from its duration, distance and fare."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.grid import START_CELL_COLUMNS, map_trips_to_grid
from farelane.functions.numbers import all_finite, all_not_null
from farelane.operators.regression import (
    coefficient_names,
    fit_groups,
    fit_rolling,
    prediction_expr,
    zero_insignificant_coefficients,
)
from farelane.operators.running import count, running
from farelane.schema import DURATION, EVENT_ORDER, EVENT_TIME
from farelane.scratch import materialize

TARGET = "tip_amount"
PREDICTORS = (DURATION, "trip_distance", "fare_amount")
MODEL_COLUMNS = (*coefficient_names(len(PREDICTORS)), "stderr")


@dataclass(frozen=True)
class RollingFitConfig:
    """Settings for refitting once per `every` trips on the `last` trips, including the current one.

    Forecasts zero out coefficients that are not significant at `confidence`, unless it is `None`.
    `add_stderr` adds the fit's standard error to the forecast, biasing it upward.
    """

    every: int = 15
    last: int = 25_000
    confidence: float | None = 0.95
    add_stderr: bool = True

    def fits(self, observations: DataFrame) -> DataFrame:
        """Return the trips that trigger a refit, with their fits. `nth` is the input row number."""
        return fit_rolling(
            observations, "nth", TARGET, PREDICTORS, self.every, self.last
        )

    def forecasts(self, fits: DataFrame) -> DataFrame:
        if self.confidence is not None:
            fits = zero_insignificant_coefficients(
                fits, len(PREDICTORS), self.confidence
            )
        margin = F.col("stderr") if self.add_stderr else 0
        return fits.select(
            "seq", "medallion", (prediction_expr(PREDICTORS) + margin).alias("forecast")
        )


def select_observations(trips: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select trips whose target and predictors are finite, including trips outside the grid."""
    valid_trips = trips.filter(all_not_null(*order) & all_finite(TARGET, *PREDICTORS))
    return valid_trips.select(*order, "medallion", TARGET, *PREDICTORS)


def _number_observations(trips: DataFrame) -> DataFrame:
    return running(
        select_observations(trips, EVENT_ORDER), [], EVENT_ORDER, nth=count()
    )


def tip_forecast(
    trips: DataFrame, rolling: RollingFitConfig = RollingFitConfig()
) -> DataFrame:
    """Forecast the tip for each trip that triggers a refit of the rolling model."""
    return rolling.forecasts(rolling.fits(_number_observations(trips).drop(EVENT_TIME)))


def rolling_tip_model(
    trips: DataFrame, rolling: RollingFitConfig = RollingFitConfig()
) -> DataFrame:
    """Return each refit's standard error and coefficients, including insignificant ones."""
    fits = rolling.fits(_number_observations(trips).drop(EVENT_TIME, "medallion"))
    return fits.selectExpr("seq", "n AS n_trips", *MODEL_COLUMNS)


def _with_previous_fit(
    trips: DataFrame, rolling: RollingFitConfig, *extra_columns: str
) -> DataFrame:
    """Join each trip to the latest fit trained before it, if that fit has a unique solution."""
    observations = materialize(
        _number_observations(trips).select(*extra_columns, "nth", TARGET, *PREDICTORS)
    )
    fits = rolling.fits(observations.drop(*extra_columns))
    fits = materialize(
        fits.selectExpr(f"nth DIV {rolling.every} AS refit", *MODEL_COLUMNS)
    )
    out_of_sample = observations.withColumn(
        "refit", F.expr(f"(nth - 1) DIV {rolling.every}")
    )
    return out_of_sample.join(fits.filter(all_not_null("beta0")), "refit")


def unusual_tips(
    trips: DataFrame,
    deviations: float = 4.0,
    rolling: RollingFitConfig = RollingFitConfig(),
) -> DataFrame:
    """Return tips more than `deviations` standard errors from their out-of-sample prediction."""
    expected_tip = prediction_expr(PREDICTORS)
    return (
        _with_previous_fit(trips, rolling, "seq", "medallion")
        .filter(F.abs(F.col(TARGET) - expected_tip) > deviations * F.col("stderr"))
        .select(
            "seq", "medallion", TARGET, expected_tip.alias("expected_tip"), "stderr"
        )
    )


def tip_forecast_backtest(
    trips: DataFrame, rolling: RollingFitConfig = RollingFitConfig()
) -> DataFrame:
    """Compute daily error metrics, scoring each fit on the trips between it and the next refit."""
    error = prediction_expr(PREDICTORS) - F.col(TARGET)
    return (
        _with_previous_fit(trips, rolling, EVENT_TIME)
        .groupBy(F.to_date(EVENT_TIME).alias("day"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error + F.col("stderr"))).alias("mae_with_stderr"),
        )
    )


def tip_models_per_cell(trips: DataFrame, min_trips: int = 15) -> DataFrame:
    """Fit a separate model for each 500 m pickup cell with at least `min_trips` trips."""
    valid_trips = map_trips_to_grid(trips.filter(all_finite(TARGET, *PREDICTORS)))
    fits = fit_groups(valid_trips, START_CELL_COLUMNS, TARGET, PREDICTORS).filter(
        F.col("n") >= min_trips
    )
    return fits.selectExpr(*START_CELL_COLUMNS, "n AS n_trips", *MODEL_COLUMNS)
