"""Trip duration model that uses only the pickup and dropoff locations and the pickup time.

The model is linear in log duration, so distance, hour and districts have multiplicative effects,
and a prediction is a typical duration (geometric mean) rather than an arithmetic mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.grid import (
    COARSE_GRID,
    END_CELL_COLUMNS,
    START_CELL_COLUMNS,
    map_trips_to_grid,
)
from farelane.functions.numbers import all_finite, all_not_null
from farelane.models import saved
from farelane.schema import DURATION

_DISTRICT_CELLS = 8
_REGULARIZATION = 2.0
_MAX_LOG_DURATION = 700

_DISTRICT_EXPR_TEMPLATE = (
    f"concat_ws('_', {{0}} DIV {_DISTRICT_CELLS}, {{1}} DIV {_DISTRICT_CELLS})"
)
_CATEGORICAL_FEATURES = {
    "hour_and_weekend": "concat_ws('_', hour(pickup_datetime), weekday(pickup_datetime) >= 5)",
    "start_district": _DISTRICT_EXPR_TEMPLATE.format(*START_CELL_COLUMNS),
    "ending_district": _DISTRICT_EXPR_TEMPLATE.format(*END_CELL_COLUMNS),
}
_LOG_DISTANCE_EXPR = "rint(10 * log(0.5 + hypot(dx, dy))) / 10"
_NUMERIC_FEATURES = {
    "log_distance": _LOG_DISTANCE_EXPR,
    "log_distance_squared": f"pow({_LOG_DISTANCE_EXPR}, 2)",
}


def _build_examples(trips: DataFrame) -> DataFrame:
    x0, y0, x1, y1 = COARSE_GRID.positions()
    valid_trips = trips.filter(
        all_not_null("pickup_datetime") & all_finite(DURATION) & (F.col(DURATION) > 0)
    )
    feature_exprs = (
        f"{expr} AS {name}"
        for name, expr in (_CATEGORICAL_FEATURES | _NUMERIC_FEATURES).items()
    )
    with_offsets = map_trips_to_grid(valid_trips).withColumns(
        {"dx": x1 - x0, "dy": y1 - y0}
    )
    return with_offsets.selectExpr("seq", f"{DURATION} AS actual_secs", *feature_exprs)


def _build_pipeline(n_examples: int) -> Pipeline:
    """Build the feature hashing and linear regression pipeline.

    Light regularization ensures a unique solution despite collinear categorical features.
    """
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES], outputCol="categories", numFeatures=1024
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
    )
    regressor = LinearRegression(
        weightCol="weight", regParam=_REGULARIZATION / n_examples, solver="normal"
    )
    return Pipeline(stages=[hasher, assembler, regressor])


def train(trips: DataFrame, path: str) -> None:
    grouped = _build_examples(trips).groupBy(*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)
    examples = grouped.agg(
        F.avg(F.log("actual_secs")).alias("label"), F.count("*").alias("weight")
    )
    saved.train_and_save(examples, _build_pipeline, path)


def score(trips: DataFrame, path: str) -> DataFrame:
    """Return each trip's `actual_secs` and `predicted_secs` (null if there was no training data)."""
    examples = _build_examples(trips)
    model = saved.load(trips.sparkSession, path)
    if model is None:
        return examples.selectExpr(
            "seq", "actual_secs", "CAST(NULL AS DOUBLE) AS predicted_secs"
        )
    seconds_expr = (
        f"exp(least(greatest(prediction, -{_MAX_LOG_DURATION}), {_MAX_LOG_DURATION}))"
    )
    scored = model.transform(examples)
    return scored.selectExpr("seq", "actual_secs", f"{seconds_expr} AS predicted_secs")
