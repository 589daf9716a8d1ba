"""Time windows: tumbling, hopping, and per-row trailing and leading windows.

Tumbling and hopping windows are `[window_start, end)` and aligned to the epoch. They also support
streaming DataFrames and respect the stream's watermark if it has one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.times import floor_time, to_interval_string
from farelane.operators.running import MergeableAggregate, max_aggregate, running, total

WINDOW_START = "window_start"

AT, SIGN = "_at", "_sign"


def with_watermark(stream: DataFrame, time: str, delay: timedelta) -> DataFrame:
    """Drop null event times and set a watermark so rows and state over `delay` late can expire."""
    return stream.filter(F.isnotnull(time)).withWatermark(
        time, to_interval_string(delay)
    )


def aggregate_tumbling_windows(
    df: DataFrame,
    time: str,
    length: timedelta,
    keys: Sequence[str],
    offset: timedelta = timedelta(0),
    /,
    **aggregates: Column,
) -> DataFrame:
    """Compute the named aggregates per tumbling window and key."""
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    if df.isStreaming:
        window = F.window(
            time, to_interval_string(length), startTime=to_interval_string(offset)
        )
        return _aggregate_stream_windows(df, window, keys, agg_exprs)
    return df.groupBy(floor_time(time, length, offset).alias(WINDOW_START), *keys).agg(
        *agg_exprs
    )


def aggregate_hopping_windows(
    df: DataFrame,
    time: str,
    length: timedelta,
    slide: timedelta,
    keys: Sequence[str],
    /,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Aggregate per key over hopping windows of `length` that start every `slide`.

    Batch input is pre-aggregated per slide, so only partial results are copied into each window.
    """
    if length % slide:
        raise ValueError(
            f"A window of {length} is not a whole number of slides of {slide}."
        )
    partials = {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
    if df.isStreaming:
        window = F.window(time, to_interval_string(length), to_interval_string(slide))
        agg_exprs = [partial.alias(name) for name, partial in partials.items()]
        return _aggregate_stream_windows(df, window, keys, agg_exprs)
    slide_offsets = F.explode(F.sequence(F.lit(0), F.lit(length // slide - 1))).alias(
        "_back"
    )
    return (
        aggregate_tumbling_windows(df, time, slide, keys, **partials)
        .select("*", slide_offsets)
        .groupBy(
            (F.col(WINDOW_START) - F.col("_back") * slide).alias(WINDOW_START), *keys
        )
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregates.items()))
    )


def _aggregate_stream_windows(
    stream: DataFrame, window: Column, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    grouped = stream.groupBy(window, *keys).agg(*aggregates)
    return grouped.select(
        F.col("window.start").alias(WINDOW_START), *grouped.columns[1:]
    )


def add_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    length: timedelta,
    /,
    **values: Column,
) -> DataFrame:
    """Add per-key sums over the time range `(t - length, t]`, up to and including the current row.

    `order` is the time column followed by its tie-breakers. Values are added when a row enters the
    window and subtracted when it leaves, so they should be integers or decimals. The cost is
    linear regardless of how many rows a window holds.
    """
    return (
        _aggregate_window_events(df, keys, order, length, values)
        .filter(F.col(SIGN) == 1)
        .drop(AT, SIGN)
    )


def add_leading_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    length: timedelta,
    /,
    **values: Column,
) -> DataFrame:
    """Add per-key sums over the following rows that occur less than `length` after the current row.

    Also adds `last`, a struct of the `order` columns of the last such row, or of the current row
    if there is none. When a row leaves the trailing window, exactly those following rows are in it.
    """
    last_entered = max_aggregate(F.when(F.col(SIGN) == 1, F.struct(*order)))
    aggregated = _aggregate_window_events(
        df, keys, order, length, values, last=last_entered
    )
    return aggregated.filter(F.col(SIGN) == -1).drop(AT, SIGN)


def explode_window_events(df: DataFrame, time: str, length: timedelta) -> DataFrame:
    """Explode each row into a window entry event (`SIGN` 1) and an exit event (`SIGN` -1).

    `AT` is the row's time for the entry and `length` later for the exit.
    """
    events = df.withColumn(SIGN, F.expr("explode(array(1, -1))"))
    entry_time = F.col(time)
    return events.withColumn(
        AT, F.when(F.col(SIGN) == 1, entry_time).otherwise(entry_time + length)
    )


def _aggregate_window_events(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    length: timedelta,
    values: dict[str, Column],
    **extra_aggregates: MergeableAggregate,
) -> DataFrame:
    time_col, *tie_breakers = order
    sums = {name: total(value * F.col(SIGN)) for name, value in values.items()}
    return running(
        explode_window_events(df, time_col, length),
        keys,
        [AT, SIGN, *tie_breakers],
        **sums,
        **extra_aggregates,
    )
