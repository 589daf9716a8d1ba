"""Logistic regression model of the probability of a recorded tip, given fare, hour and district."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.grid import COARSE_GRID
from farelane.functions.numbers import all_finite, all_not_null
from farelane.models import saved
from farelane.plans.forecast import PREDICTORS, TARGET
from farelane.schema import EVENT_TIME

_DISTRICT_CELLS = 5
_REGULARIZATION = 10.0

_TIME_OF_DAY_ANGLE = f"2 * pi() * hour({EVENT_TIME}) / 24"
_NUMERIC_FEATURES = {
    "log_fare": "rint(5 * log1p(least(greatest(fare_amount, 0), 1000))) / 5",
    **{
        f"{func}_{n}": f"{func}({n} * {_TIME_OF_DAY_ANGLE})"
        for func in ("sin", "cos")
        for n in (1, 2)
    },
}


def _build_examples(trips: DataFrame) -> DataFrame:
    x, y = (F.floor(index / _DISTRICT_CELLS) for index in COARSE_GRID.indexes()[:2])
    return trips.filter(
        all_not_null(EVENT_TIME) & all_finite(TARGET, *PREDICTORS)
    ).select(
        "seq",
        (F.col(TARGET) > 0).alias("tipped"),
        F.concat_ws("_", x, y).alias("district"),
        *(F.expr(expr).alias(name) for name, expr in _NUMERIC_FEATURES.items()),
    )


def _build_pipeline(n_examples: int) -> Pipeline:
    """Build the feature hashing and logistic regression pipeline.

    Regularization scales inversely with `n_examples`, so it only shrinks the coefficients of
    districts with few trips.
    """
    hasher = FeatureHasher(
        inputCols=[*_NUMERIC_FEATURES, "district"],
        outputCol="features",
        numFeatures=1 << 14,
    )
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / n_examples,
        standardization=False,
        maxIter=15,
    )
    return Pipeline(stages=[hasher, classifier])


def train(trips: DataFrame, path: str) -> None:
    label = F.col("tipped").cast("double").alias("label")
    grouped = _build_examples(trips).groupBy("district", *_NUMERIC_FEATURES, label)
    saved.train_and_save(
        grouped.agg(F.count("*").alias("weight")), _build_pipeline, path
    )


def score(trips: DataFrame, path: str) -> DataFrame:
    """Return each trip's `tipped` label and `tip_chance` (null if there was no training data)."""
    examples = _build_examples(trips)
    model = saved.load(trips.sparkSession, path)
    if model is None:
        return examples.selectExpr(
            "seq", "tipped", "CAST(NULL AS DOUBLE) AS tip_chance"
        )
    tip_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        "seq", "tipped", tip_probability.alias("tip_chance")
    )
