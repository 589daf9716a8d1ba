"""Exact medians computed without collecting a group's values in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.slicing import SLICE, SlicePlan
from farelane.scratch import materialize


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's row count `n` and its `lower` and `upper` median, equal if `n` is odd.

    Duplicate values are pre-aggregated into counts before the shuffle. A key with many distinct
    values is sliced, and each slice's row offset comes from a broadcast of per-slice totals.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(F.count("*").alias("_times")))
    slice_plan = SlicePlan.of(counts, keys, [value_col])
    sliced = slice_plan.assign(counts)
    slice_window = slice_plan.window()
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    cumulative = slice_plan.share_out(sliced).withColumns(
        {
            "_reached": F.sum("_times").over(
                slice_window.rowsBetween(full_frame[0], Window.currentRow)
            ),
            "n": F.sum("_times").over(slice_window.rowsBetween(*full_frame)),
        }
    )
    if slice_plan.is_cut:
        key_window = Window.partitionBy(slice_plan.first_of_key()).orderBy(SLICE)
        slice_totals = (
            sliced.filter(F.col(SLICE) > 0)
            .groupBy(SLICE)
            .agg(F.sum("_times").alias("_times"))
            .select(
                SLICE,
                (F.sum("_times").over(key_window) - F.col("_times")).alias("_before"),
                F.sum("_times").over(key_window.rowsBetween(*full_frame)).alias("_all"),
            )
        )
        cumulative = (
            cumulative.join(slice_plan.per_slice(slice_totals), SLICE, "left")
            .withColumn("_reached", F.expr("_reached + coalesce(_before, 0)"))
            .withColumn("n", F.coalesce("_all", "n"))
        )
    return (
        cumulative.filter("_reached >= (n + 1) DIV 2 AND _reached - _times <= n DIV 2")
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            F.min(value_col).alias("lower"),
            F.max(value_col).alias("upper"),
        )
    )
