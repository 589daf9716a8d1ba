"""Trailing window counts with streaming semantics, over rows that may arrive out of order.

A row's count includes the rows that arrived no later and whose event time falls in its window.
Arrival and event time are different orderings, so no window frame can express this, and a
self-join would be quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.times import to_micros
from farelane.operators.arrays import apply_to_slices, sum_weights_in_range
from farelane.operators.slicing import SLICE, SlicePlan
from farelane.operators.windows import AT, SIGN, explode_window_events
from farelane.scratch import materialize

_ARRIVED_IN, _SUM = "_arrived_in", "_sum"


def with_trailing_sum_by_arrival(
    df: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
    time_col: str,
    duration: timedelta,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the per-key sum of `weight_col` over event times in `(t - duration, t]`.

    Only rows up to and including the current row, ordered by `arrival_cols`, are summed. Weights
    must be 64-bit integers.
    """
    slice_plan = SlicePlan.of(df, keys, arrival_cols)
    ts = F.unix_micros(time_col)
    sums = _with_running_range_sum(
        slice_plan.assign(df), slice_plan, weight_col, ts, ts - to_micros(duration), ts
    )
    if slice_plan.is_cut:
        sums = materialize(sums)
        weights_by_time = (
            sums.filter(F.col(SLICE) > 0)
            .groupBy(*keys, F.col(SLICE).alias(_ARRIVED_IN), time_col)
            .agg(F.sum(weight_col).alias(weight_col))
        )
        earlier_sums = _sum_earlier_slices(
            materialize(weights_by_time), keys, time_col, duration, weight_col
        )
        earlier_sums = earlier_sums.filter(slice_plan.resumes()).select(
            SLICE, time_col, "_earlier"
        )
        merged = sums.filter(slice_plan.resumes()).join(earlier_sums, [SLICE, time_col])
        merged = merged.withColumn(_SUM, F.col(_SUM) + F.col("_earlier"))
        sums = sums.filter(~slice_plan.resumes()).union(merged.select(sums.columns))
    return sums.select(*df.columns, F.col(_SUM).alias(output_col))


def _sum_earlier_slices(
    weights_by_time: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    weight_col: str,
) -> DataFrame:
    """Compute `_earlier`, the in-window weight from earlier slices, per arrival slice and time.

    This is the same range sum with the orderings swapped: sweep by event time and compare arrival
    slices. The sweep is itself sliced, and each slice starts with the weight still in the window.
    """
    events = explode_window_events(weights_by_time, time_col, duration)
    events = events.withColumn(weight_col, F.col(weight_col) * F.col(SIGN))
    sweep_plan = SlicePlan.of(events, keys, [AT, SIGN, _ARRIVED_IN])
    events = sweep_plan.assign(events)
    if sweep_plan.is_cut:
        sweep_window = Window.partitionBy(*keys, _ARRIVED_IN).orderBy(SLICE)
        carryover = (
            events.groupBy(*keys, _ARRIVED_IN, SLICE)
            .agg(F.sum(weight_col).alias(weight_col))
            .withColumn(weight_col, F.sum(weight_col).over(sweep_window))
            .withColumn("_until", F.lead(SLICE).over(sweep_window))
            .filter(F.col(weight_col) != 0)
            .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + 1, "_until")))
            .drop("_until")
        )
        events = events.unionByName(carryover, allowMissingColumns=True)
    arrival_slice = F.col(_ARRIVED_IN)
    sums = _with_running_range_sum(
        events, sweep_plan, weight_col, arrival_slice, F.lit(-1), arrival_slice - 1
    )
    return sums.filter(F.col(SIGN) == 1).select(
        *keys, arrival_slice.alias(SLICE), time_col, F.col(_SUM).alias("_earlier")
    )


def _with_running_range_sum(
    sliced_df: DataFrame,
    slice_plan: SlicePlan,
    weight_col: str,
    value: Column,
    low: Column,
    high: Column,
) -> DataFrame:
    """Add a running sum of weights per key and slice, over rows with `value` in `(low, high]`."""
    temp_cols = {"_value": value, "_low": low, "_high": high}
    input_cols = (weight_col, *temp_cols)

    def compute_sums(
        table: pa.Table, start: np.ndarray, _: np.ndarray
    ) -> list[pa.Array]:
        weights, values, lows, highs = (table[name].to_numpy() for name in input_cols)
        stop = np.arange(len(table)) + 1
        return [
            pa.array(sum_weights_in_range(values, weights, start, stop, lows, highs))
        ]

    sums = apply_to_slices(
        sliced_df.withColumns(temp_cols), slice_plan, compute_sums, f"{_SUM} bigint"
    )
    return sums.drop(*temp_cols)
