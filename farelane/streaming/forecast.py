"""Streaming job that forecasts tips."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.operators.running import count, running
from farelane.plans.forecast import (
    PREDICTORS,
    TARGET,
    RollingFitConfig,
    select_observations,
)
from farelane.schema import ARRIVAL_ORDER
from farelane.scratch import materialize
from farelane.sinks.tables import LabelledLog, UpsertTable
from farelane.streaming.job import Batch, OrderedJob


class TipForecast(OrderedJob):
    """Refits the rolling regression as trips arrive, and logs a forecast at every refit.

    State holds the running trip count and the trips in the latest training window.
    """

    def __init__(self, folder: Folder, rolling: RollingFitConfig = RollingFitConfig()):
        super().__init__(folder)
        self.rolling = rolling
        observation_ddl = ", ".join(f"{name} double" for name in (TARGET, *PREDICTORS))
        self.window = UpsertTable(
            folder / "state" / "window", f"nth bigint, {observation_ddl}"
        )
        self.forecasts = LabelledLog(
            folder / "log",
            "Tip forecast:",
            "seq bigint, medallion string, forecast double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_observations(stream, ARRIVAL_ORDER)

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        offset = state.get("n_trips", 0)
        row_num = F.col("nth")
        state["n_trips"] = offset + batch.facts["size"]
        new_trips = running(batch.rows, [], ARRIVAL_ORDER, nth=count()).withColumn(
            "nth", row_num + offset
        )
        trips = materialize(new_trips).unionByName(
            self.window.read(batch.id), allowMissingColumns=True
        )
        fits = self.rolling.fits(trips).filter(row_num > offset)
        self.log(self.forecasts, self.rolling.forecasts(fits), batch)
        self.window.replace(
            trips.filter(row_num > state["n_trips"] - self.rolling.last), batch.id
        )

    def result(self) -> DataFrame:
        return self.forecasts.entries()
