"""Spark ML model persistence. Retraining replaces a model without affecting its readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.scratch import materialize_and_measure, temporary_checkpoints
from farelane.sinks.runs import current_run, new_run


def train_and_save(
    examples: DataFrame, build_pipeline: Callable[[int], Pipeline], path: str
) -> None:
    """Fit and save a pipeline built for the total trip count. Empty input saves an empty run.

    Each row of `examples` represents `weight` trips with identical features. The features have low
    cardinality, so the trips are read only once regardless of the number of training passes.
    """
    with temporary_checkpoints(), new_run(Folder(examples.sparkSession, path)) as run:
        examples, metrics = materialize_and_measure(examples, size=F.sum("weight"))
        if metrics["size"]:
            build_pipeline(metrics["size"]).fit(examples).save((run / "model").path)


def load(spark: SparkSession, path: str) -> PipelineModel | None:
    model_folder = current_run(Folder(spark, path)) / "model"
    return PipelineModel.load(model_folder.path) if model_folder.exists() else None
