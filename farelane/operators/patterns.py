"""Per-key event pattern matching that sorts rows instead of enumerating row pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelane.functions.times import to_micros
from farelane.operators.running import (
    MergeableAggregate,
    max_aggregate,
    min_aggregate,
    lag_across_slices,
    add_reverse_running_aggregates,
    running,
    total,
)
from farelane.operators.slicing import SLICE, SlicePlan
from farelane.scratch import materialize

_BACK = "_back"
_NEAREST = "_nearest"
_CHANGE = "_change"


def not_followed_by(
    df: DataFrame,
    order: Sequence[str],
    trigger_keys: Sequence[str],
    match_keys: Sequence[str],
    deadline: str,
    match_time: Column,
) -> DataFrame:
    """Return the rows that no later row matches strictly before their `deadline`.

    A later row matches, at `match_time`, if its `match_keys` columns equal this row's
    `trigger_keys` columns. The caller is responsible for checking that a deadline has passed.
    """
    keys = {
        f"_key{index}": F.when(F.col("_waits") == 1, F.col(trigger_key)).otherwise(
            F.col(match_key)
        )
        for index, (trigger_key, match_key) in enumerate(
            zip(trigger_keys, match_keys, strict=True)
        )
    }
    exploded = df.withColumn("_waits", F.expr("explode(array(0, 1))")).withColumns(keys)
    earliest_match = min_aggregate(F.when(F.col("_waits") == 0, match_time))
    # Restore the `trigger_keys` columns from the partition keys to avoid shuffling them twice.
    restored_cols = {
        name: F.col(key).cast(df.schema[name].dataType)
        for name, key in zip(trigger_keys, keys)
    }
    return (
        add_reverse_running_aggregates(
            exploded, list(keys), [*order, "_waits"], _answer=earliest_match
        )
        .filter(f"_waits = 1 AND (_answer IS NULL OR _answer >= {deadline})")
        .withColumns(restored_cols)
        .select(df.columns)
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_cols: Mapping[str, str],
    is_session_start: Column,
    /,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Split each key's rows into sessions and aggregate each session into one row.

    `lag_cols` names columns to take from the previous row, as in `previous`. `is_session_start`
    may reference them and must be true for a key's first row. The output column `first` is a
    struct of the `order` columns of the session's first row.
    """
    slice_plan = SlicePlan.of(df, keys, order)
    running_window = slice_plan.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_start = F.when(is_session_start, F.struct(*order))
    partial_sessions = (
        lag_across_slices(slice_plan.assign(df), slice_plan, lag_cols)
        .select(
            "*",
            F.last(session_start, ignorenulls=True).over(running_window).alias("first"),
            F.count(session_start).over(running_window).alias("_nth"),
        )
        .groupBy(*keys, SLICE, "_nth", "first")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    if not slice_plan.is_cut:
        return partial_sessions.drop(SLICE)

    # A partial session with no start sorts first in its slice and continues the preceding session.
    partial_sessions = materialize(partial_sessions.withColumnRenamed(SLICE, "_part"))
    return (
        running(
            partial_sessions, keys, ["_part", "_nth"], _start=max_aggregate("first")
        )
        .groupBy(*keys, F.col("_start").alias("first"))
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregates.items()))
    )


def count_nearby_points(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    within: timedelta,
    /,
    unlike: str | None = None,
    **lookahead_aggregates: MergeableAggregate,
) -> DataFrame:
    """For each probe, sum the weights of the same-key points less than `within` away in time.

    Both inputs have the `keys` and `order` columns (a timestamp, then tie-breakers); points also
    have a `weight`. Adds `n_before` for points strictly before the probe and `n_after` for the
    rest. `lookahead_aggregates` cover all points at or after the probe's time, ignoring `within`.
    If `unlike` names a column in both inputs, `next_unlike` is the time of the first of those
    points whose value in that column differs from the probe's.

    Each row is shuffled once. Only points near a slice boundary are copied to two or three slices.
    """
    time_col, *tie_breakers = order
    within_micros = to_micros(within)
    # In reverse time order, a point enters the range before the probe, passes it, then exits.
    event_offsets = {
        "_reached": 1 - within_micros,
        "_passed": 0,
        "_dropped": within_micros,
    }
    passed_aggregates = dict(lookahead_aggregates)
    if unlike:
        passed_aggregates[_NEAREST] = max_aggregate(
            F.struct(_BACK, F.col(unlike).alias("value"))
        )
        passed_aggregates[_CHANGE] = max_aggregate(F.lit(None).cast("long"))
    aggregates = {
        event: _restrict_fold_to_slice(event, total("weight"))
        for event in event_offsets
    }
    aggregates |= {
        name: _restrict_fold_to_slice("_passed", agg)
        for name, agg in passed_aggregates.items()
    }

    reversed_time = F.bitwise_not(F.unix_micros(time_col))
    slice_plan, sliced_probes, sliced_points = _assign_slices_by_offsets(
        probes.withColumn(_BACK, reversed_time),
        points.withColumn(_BACK, reversed_time),
        keys,
        tie_breakers,
        event_offsets,
    )
    values = (agg.value.alias(name) for name, agg in aggregates.items())
    sliced_points = sliced_points.select(*keys, SLICE, _BACK, *values)
    if slice_plan.is_cut:
        carry_over = _build_carry_over_rows(sliced_points, slice_plan, aggregates)
        sliced_points = sliced_points.unionByName(carry_over, allowMissingColumns=True)
    sliced_probes = sliced_probes.drop(time_col).withColumn("_asks", F.lit(True))
    combined = slice_plan.share_out(
        sliced_probes.unionByName(sliced_points, allowMissingColumns=True)
    )
    aggregated = _with_running_aggregates(
        combined,
        Window.partitionBy(*keys, SLICE).orderBy(_BACK),
        aggregates,
        event_offsets,
    )

    reached, passed, dropped = map(F.zeroifnull, event_offsets)
    output_cols = {"n_before": reached - passed, "n_after": passed - dropped}
    if unlike:
        is_same_value = F.col(_NEAREST)["value"].eqNullSafe(F.col(unlike))
        next_unlike = F.when(is_same_value, F.col(_CHANGE)).otherwise(
            F.col(_NEAREST)[_BACK]
        )
        output_cols["next_unlike"] = _decode_reversed_time(next_unlike)
    result = aggregated.filter("_asks").withColumns(
        {time_col: _decode_reversed_time(F.col(_BACK)), **output_cols}
    )
    return result.select(*probes.columns, *output_cols, *lookahead_aggregates)


def _decode_reversed_time(reversed_time: Column) -> Column:
    return F.timestamp_micros(F.bitwise_not(reversed_time))


def _restrict_fold_to_slice(
    event_slice_col: str, agg: MergeableAggregate
) -> MergeableAggregate:
    return agg.of(F.when(F.col(event_slice_col) == F.col(SLICE), agg.value))


def _assign_slices_by_offsets(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    event_offsets: Mapping[str, int],
) -> tuple[SlicePlan, DataFrame, DataFrame]:
    """Assign each probe a `SLICE` and copy each point to every slice where it has an event.

    `event_offsets` maps each event to its offset from the point's `_BACK`. Each event's slice is
    stored in a column named after the event.
    """

    def with_sort_keys(df: DataFrame, event_index: Column, offset: Column) -> DataFrame:
        return df.withColumns({"_at": F.col(_BACK) + offset, "_nth": event_index})

    offsets = [F.lit(offset).cast("long") for offset in event_offsets.values()]
    probes = with_sort_keys(probes, F.lit(len(event_offsets)), F.lit(0))
    points = points.unionByName(
        probes.select(*tie_breakers).limit(0), allowMissingColumns=True
    )
    events = points.select("*", F.posexplode(F.array(*offsets)).alias("_nth", "_shift"))
    events = with_sort_keys(events, F.col("_nth"), F.col("_shift"))
    order = ["_at", "_nth", *tie_breakers]
    positions = probes.select(*keys, *order).union(events.select(*keys, *order))
    slice_plan = SlicePlan.of(positions, keys, order)
    for event_index, (event, offset) in enumerate(zip(event_offsets, offsets)):
        points = slice_plan.assign(
            with_sort_keys(points, F.lit(event_index), offset)
        ).withColumnRenamed(SLICE, event)
    points = points.withColumn(
        SLICE, F.explode(F.array_distinct(F.array(*event_offsets)))
    )
    return slice_plan, slice_plan.assign(probes).drop("_at", "_nth"), points


def _build_carry_over_rows(
    points: DataFrame,
    slice_plan: SlicePlan,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Build one row per slice that aggregates its key's earlier slices. The row sorts first."""
    points = points.filter(slice_plan.continues())
    if _CHANGE in aggregates:
        nearest = points.groupBy(SLICE).agg(F.max(_NEAREST).alias("_other"))
        points = _update_change_time(
            points.join(slice_plan.per_slice(nearest), SLICE), F.col("_other")
        )
    partials = (agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    key_window = Window.partitionBy(*slice_plan.keys).orderBy(SLICE)
    cumulative = _with_running_aggregates(
        points.groupBy(*slice_plan.keys, SLICE).agg(*partials),
        key_window,
        aggregates,
        {},
    )
    # Forward-fill across slices that have no points.
    last_target_slice = F.coalesce(
        F.lead(SLICE).over(key_window), slice_plan.last_of_key()
    )
    target_slices = F.explode(F.sequence(F.col(SLICE) + 1, "_until")).alias(SLICE)
    return cumulative.withColumn("_until", last_target_slice).select(
        *slice_plan.keys, target_slices, *aggregates
    )


def _with_running_aggregates(
    df: DataFrame,
    window: WindowSpec,
    aggregates: Mapping[str, MergeableAggregate],
    lags: Mapping[str, int],
) -> DataFrame:
    """Aggregate each column over a range frame up to the current row minus its lag, inclusive."""
    if _CHANGE in aggregates:
        previous_nearest = F.max(_NEAREST).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        df = _update_change_time(
            df.withColumn("_other", previous_nearest), F.col("_other")
        )
    running_cols = {}
    for name, agg in aggregates.items():
        running_window = window.rangeBetween(
            Window.unboundedPreceding, -lags.get(name, 0)
        )
        running_cols[name] = agg.aggregate(name).over(running_window)
    return df.withColumns(running_cols)


def _update_change_time(df: DataFrame, other: Column) -> DataFrame:
    """Merge the `other` point into `_CHANGE`, the earliest time two distinct values are seen."""
    current = F.col(_NEAREST)
    values_differ = (
        current.isNotNull()
        & other.isNotNull()
        & ~current["value"].eqNullSafe(other["value"])
    )
    change_time = F.when(values_differ, F.least(current[_BACK], other[_BACK]))
    return df.withColumn(_CHANGE, F.greatest(_CHANGE, change_time))
