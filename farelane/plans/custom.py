"""A windowed report built from user-defined functions, with an example definition."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import all_not_null
from farelane.functions.times import DAY, floor_time
from farelane.operators import custom
from farelane.operators.running import previous
from farelane.operators.windows import WINDOW_START
from farelane.schema import EVENT_ORDER, EVENT_TIME, TAXI
from farelane.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = "key"


@dataclass(frozen=True)
class CustomReport:
    """The steps of a report, in execution order. Each step operates on pandas DataFrames.

    - `keep` filters the trips and receives only the columns in `reads`.
    - `shape` maps them to `shaped_schema`, preserving `seq`, `medallion` and `dropoff_datetime`.
    - `match` maps each pair of a taxi's consecutive trips to a row of `matched_schema`. The row
      is assigned to a tumbling `window` by its `dropoff_datetime`.
    - `key` computes a string grouping key for each matched row.
    - `reduce` merges the `values` columns of two rows with the same window and key.
    - `pick` receives all of a window's reduced rows, and returns a subset of them or rows of
      `picked_schema`. See `custom.apply_to_groups`, which also covers `pick_is_mergeable`.
    """

    reads: tuple[str, ...]
    keep: custom.RowsToColumn
    shape: custom.RowsToRows
    shaped_schema: str
    match: custom.PairsToRows
    matched_schema: str
    window: timedelta
    key: custom.RowsToColumn
    values: tuple[str, ...]
    reduce: custom.PairsToRows
    pick: custom.RowsToRows
    picked_schema: str | None = None
    pick_is_mergeable: bool = False

    def shaped(self, trips: DataFrame) -> DataFrame:
        """Filter and map batch or streaming trips, packing each into a `trip` struct."""
        filtered = custom.filter_rows(trips.select(*self.reads), self.keep)
        mapped = custom.map_rows(filtered, self.shape, self.shaped_schema)
        packed = mapped.select(
            *EVENT_ORDER, *TAXI, F.struct(*mapped.columns).alias("trip")
        )
        return packed.where(all_not_null(*TAXI, EVENT_TIME))

    def keyed(self, paired: DataFrame) -> DataFrame:
        """Return the window, key and values of each `shaped` trip that has a `previous_trip`."""
        pairs = paired.where(all_not_null("previous_trip"))
        matches = custom.select_matches(
            pairs, "previous_trip", "trip", self.match, self.matched_schema
        )
        window = floor_time(EVENT_TIME, self.window).alias(WINDOW_START)
        return custom.with_computed_column(matches, self.key, KEY, "string").select(
            window, KEY, *self.values
        )

    def reduced(self, keyed: DataFrame) -> DataFrame:
        return custom.reduce_by_key(keyed, [WINDOW_START, KEY], self.reduce)

    def picked(self, reduced: DataFrame) -> DataFrame:
        return custom.apply_to_groups(
            reduced,
            [WINDOW_START],
            self.pick,
            self.picked_schema,
            self.pick_is_mergeable,
        )

    def over_history(
        self, trips: DataFrame, order: tuple[str, ...] = EVENT_ORDER
    ) -> DataFrame:
        """Run the report in batch mode. See `streaming.custom` for the streaming equivalent."""
        paired = previous(
            materialize(self.shaped(trips)), TAXI, order, previous_trip="trip"
        )
        return self.picked(self.reduced(self.keyed(paired)))


def _is_paid(trips: pd.DataFrame) -> pd.Series:
    has_valid_amounts = trips["fare_amount"].between(0.01, 1e6) & trips[
        "tip_amount"
    ].between(0, 1e6)
    return has_valid_amounts & trips["pickup_datetime"].notna()


def _convert_to_cents(trips: pd.DataFrame) -> pd.DataFrame:
    amounts = trips[["fare_amount", "tip_amount"]]
    fare, tip = np.rint(amounts.to_numpy().T * 100).astype("int64")
    return trips.drop(columns=amounts.columns).assign(fare_cents=fare, tip_cents=tip)


def _compute_wait(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    wait = (second["pickup_datetime"] - first["dropoff_datetime"]).dt.total_seconds()
    return second[["dropoff_datetime", "fare_cents", "tip_cents"]].assign(
        wait_secs=wait, n_trips=1
    )


def _assign_wait_band(fares: pd.DataFrame) -> pd.Series:
    bin_edges = [-np.inf, 0, 300, 900, 3600, np.inf]
    labels = [
        "overlapping",
        "under 5 min",
        "under 15 min",
        "under an hour",
        "after a break",
    ]
    return pd.cut(fares["wait_secs"], bin_edges, right=False, labels=labels).astype(str)


def _top_bands_by_tip_share(bands: pd.DataFrame) -> pd.DataFrame:
    ranked = bands.assign(share=-bands["tip_cents"] / bands["fare_cents"])
    return ranked.sort_values(["share", KEY]).head(3).drop(columns="share")


# Example report: the three wait-time bands with the highest tip-to-fare ratio per day.
TIPS_BY_WAIT = CustomReport(
    reads=(
        "seq",
        "medallion",
        "pickup_datetime",
        "dropoff_datetime",
        "fare_amount",
        "tip_amount",
    ),
    keep=_is_paid,
    shape=_convert_to_cents,
    shaped_schema=(
        "seq bigint, medallion string, pickup_datetime timestamp, dropoff_datetime timestamp,"
        " fare_cents bigint, tip_cents bigint"
    ),
    match=_compute_wait,
    matched_schema=(
        "dropoff_datetime timestamp, fare_cents bigint, tip_cents bigint, wait_secs double,"
        " n_trips bigint"
    ),
    window=DAY,
    key=_assign_wait_band,
    values=("n_trips", "fare_cents", "tip_cents"),
    reduce=pd.DataFrame.add,
    pick=_top_bands_by_tip_share,
)
