"""Linear regression model of the tip amount, trained once and saved as a single-row table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from farelane.files import Folder
from farelane.functions.numbers import all_finite
from farelane.operators.regression import fit_groups, prediction_expr
from farelane.plans.forecast import MODEL_COLUMNS, PREDICTORS, TARGET
from farelane.sinks.runs import current_run, new_run

_MODEL_SCHEMA = StructType([StructField(name, DoubleType()) for name in MODEL_COLUMNS])


def train(trips: DataFrame, path: str) -> None:
    model_df = fit_groups(
        trips.filter(all_finite(TARGET, *PREDICTORS)), [], TARGET, PREDICTORS
    )
    with new_run(Folder(trips.sparkSession, path)) as run:
        model_df.select(*MODEL_COLUMNS).write.parquet((run / "model").path)


def score(trips: DataFrame, path: str) -> DataFrame:
    """Return each trip's `predicted_tip` (null if the fit was not unique) and `actual_tip`."""
    model = (
        (current_run(Folder(trips.sparkSession, path)) / "model")
        .read(_MODEL_SCHEMA)
        .first()
    )
    return (
        trips.filter(all_finite(*PREDICTORS))
        .withColumns(
            {name: F.lit(model[name]).cast("double") for name in MODEL_COLUMNS}
        )
        .select(
            "seq",
            prediction_expr(PREDICTORS).alias("predicted_tip"),
            F.when(all_finite(TARGET), F.col(TARGET)).alias("actual_tip"),
        )
    )
