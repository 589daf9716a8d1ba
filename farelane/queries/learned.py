"""Train models on trips before `TRAINING_ENDS` and score the remaining trips."""

from __future__ import annotations

from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.models import demand, stands, tip_amount, tip_chance, trip_duration
from farelane.schema import EVENT_TIME
from farelane.scratch import new_work_folder
from farelane.sources.tables import read_trips

TRAINING_ENDS = datetime(2024, 2, 26, tzinfo=UTC)


def _train_and_score(model: ModuleType, trips: DataFrame, time: str) -> DataFrame:
    model_path = new_work_folder(trips.sparkSession, "model").path
    model.train(trips.filter(F.col(time) < TRAINING_ENDS), model_path)
    return model.score(trips.filter(F.col(time) >= TRAINING_ENDS), model_path)


def tip_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout trip's tip using a saved regression model trained on earlier trips."""
    return _train_and_score(tip_amount, read_trips(spark, data_dir), EVENT_TIME)


def tip_chance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout trip has a recorded tip."""
    return _train_and_score(tip_chance, read_trips(spark, data_dir), EVENT_TIME)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout trip's duration from its origin, destination and pickup time."""
    return _train_and_score(
        trip_duration, read_trips(spark, data_dir), "pickup_datetime"
    )


def cell_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly pickups for each busy cell."""
    return demand.cell_demand_forecast(read_trips(spark, data_dir), TRAINING_ENDS)


def taxi_stand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all pickup locations to suggest twenty taxi stands."""
    return stands.taxi_stand_clusters(read_trips(spark, data_dir))
