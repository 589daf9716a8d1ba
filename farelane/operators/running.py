"""Skew-resistant running aggregates and lag/lead lookups that spread hot keys across tasks.

Each operator shuffles the rows once. If any keys are sliced, a second pass over the input
aggregates one row per slice; that table is broadcast unless there are too many slices.
The input is read more than once, so `materialize` it first if it is expensive to compute.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.slicing import SLICE, SlicePlan

_CARRY_IN = "_carried"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be re-aggregated or merged pairwise."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def of(self, value: Column | str) -> MergeableAggregate:
        """Return the same aggregate applied to a different value."""
        return MergeableAggregate(_to_column(value), self.aggregate, self.merge)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(_to_column(value), F.sum, operator.add)


def count() -> MergeableAggregate:
    return total(F.lit(1))


def max_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(_to_column(value), F.max, F.greatest)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(_to_column(value), F.min, F.least)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    With no keys, they cover the whole table. `order` is ascending and must be unique within a key.
    """
    slice_plan = SlicePlan.of(df, keys, order)
    sliced = slice_plan.assign(df)
    running_window = slice_plan.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partials = {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
    running_cols = {
        name: partial.over(running_window) for name, partial in partials.items()
    }
    local_results = slice_plan.share_out(sliced).withColumns(running_cols)
    if not slice_plan.is_cut:
        return local_results.drop(SLICE)

    key_window = Window.partitionBy(slice_plan.first_of_key()).orderBy(SLICE)
    carry_cols = [
        agg.aggregate(name).over(key_window).alias(name)
        for name, agg in aggregates.items()
    ]
    carry_out = (
        sliced.filter(slice_plan.continues())
        .groupBy(SLICE)
        .agg(*(partial.alias(name) for name, partial in partials.items()))
        .select(SLICE, F.struct(*carry_cols).alias(_CARRY_IN))
    )
    merged_cols = {}
    for name, agg in aggregates.items():
        carry_in = F.col(_CARRY_IN)[name]
        local_value = F.col(name)
        merged_cols[name] = F.coalesce(
            agg.merge(carry_in, local_value), carry_in, local_value
        )
    return (
        _join_carry_in(local_results, carry_out, slice_plan)
        .withColumns(merged_cols)
        .drop(SLICE, _CARRY_IN)
    )


def add_reverse_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add aggregates over the current row and all later rows with the same key."""
    reverse_order = _reverse_order_columns(df, order)
    return running(
        df.withColumns(reverse_order), keys, list(reverse_order), **aggregates
    ).drop(*reverse_order)


def previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **values: str
) -> DataFrame:
    """Add columns from the previous row with the same key; null for a key's first row."""
    slice_plan = SlicePlan.of(df, keys, order)
    return lag_across_slices(slice_plan.assign(df), slice_plan, values).drop(SLICE)


def add_lead_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **values: str
) -> DataFrame:
    """Add columns from the next row with the same key; null for a key's last row."""
    reverse_order = _reverse_order_columns(df, order)
    return previous(
        df.withColumns(reverse_order), keys, list(reverse_order), **values
    ).drop(*reverse_order)


def lag_across_slices(
    sliced: DataFrame, slice_plan: SlicePlan, values: Mapping[str, str]
) -> DataFrame:
    """Add lag columns like `previous`, keeping `SLICE` so later steps can reuse the shuffle."""
    lag_struct = F.struct(
        *(F.col(source).alias(name) for name, source in values.items())
    )
    lagged = slice_plan.share_out(sliced).withColumn(
        "_before", F.lag(lag_struct).over(slice_plan.window())
    )
    if slice_plan.is_cut:
        last_rows = (
            sliced.filter(slice_plan.continues())
            .groupBy(SLICE)
            .agg(F.max_by(lag_struct, F.struct(*slice_plan.order)).alias(_CARRY_IN))
        )
        lagged = _join_carry_in(lagged, last_rows, slice_plan)
        lagged = lagged.withColumn("_before", F.coalesce("_before", _CARRY_IN))
    return lagged.select(*sliced.columns, "_before.*")


def _reverse_order_columns(df: DataFrame, order: Sequence[str]) -> dict[str, Column]:
    """Return sort keys that reverse `order`, whose columns must be timestamps or integers."""
    dtypes = dict(df.dtypes)
    integer_cols = (
        F.unix_micros(name) if dtypes[name] == "timestamp" else name for name in order
    )
    return {
        f"_backwards{index}": F.bitwise_not(column)
        for index, column in enumerate(integer_cols)
    }


def _join_carry_in(
    df: DataFrame, carry_out: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Left-join each slice's rows to the previous slice's `carry_out` row."""
    carry_in = carry_out.withColumn(SLICE, F.col(SLICE) + 1)
    return df.join(slice_plan.per_slice(carry_in), SLICE, "left")
