"""Skew-aware joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.times import floor_time
from farelane.operators.slicing import max_slices, min_slice_rows
from farelane.scratch import materialize_and_measure
from farelane.session import shuffle_partitions

_BUCKET = "_bucket"


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], matches: str
) -> DataFrame:
    """Inner join `df` to a lookup table with one row per key, broadcasting the hot keys.

    The lookup's `matches` column holds each key's row count in `df`. Hot keys have more than
    1 / `max_slices` of the rows, so at most `max_slices` of them are broadcast. Only the rows of
    the other keys are shuffled.
    """
    keys = list(keys)
    lookup, metrics = materialize_and_measure(
        lookup, all=F.sum(matches), most=F.max(matches)
    )
    skew_threshold = max((metrics["all"] or 0) / max_slices(df), min_slice_rows(df))
    if (metrics["most"] or 0) <= skew_threshold:
        return df.join(lookup, keys)
    hot_lookup = F.broadcast(lookup.filter(F.col(matches) > skew_threshold))
    return df.join(hot_lookup, keys).union(
        df.join(hot_lookup, keys, "left_anti").join(lookup, keys)
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    within: timedelta,
) -> DataFrame:
    """Inner join rows that have the same keys and timestamps less than `within` apart.

    Rows are joined on time buckets of width `within`, so the work stays close to the output size.
    Right rows are replicated to the two adjacent buckets, so pass the smaller side as `right`.
    Skewed buckets are tiled across tasks. The inputs must share no columns other than the keys,
    and each is read twice. Streaming inputs use Spark's stream-stream join, subject to their
    watermarks.
    """
    left_ts = F.col(left_time)
    right_ts = F.col(right_time)
    in_interval = (right_ts > left_ts - within) & (right_ts < left_ts + within)
    if left.isStreaming:
        return left.join(right, list(keys)).filter(in_interval)

    bucket = floor_time(right_time, within)
    left = left.withColumn(_BUCKET, floor_time(left_time, within))
    right = right.withColumn(
        _BUCKET, F.explode(F.array(bucket - within, bucket, bucket + within))
    )
    return _tiled_join(left, right, [*keys, _BUCKET]).filter(in_interval).drop(_BUCKET)


def _tiled_join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Run a salted inner equi-join that balances the output, not just the input, across tasks.

    The cross product of a skewed key is split into a grid of tiles. Each left record is replicated
    across one grid row and each right record across one grid column, so every match is produced in
    exactly one tile.
    """
    skewed_keys = F.broadcast(_find_skewed_keys(left, right, join_keys))
    salted_keys = [*join_keys, "_row", "_column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return (
            df.join(skewed_keys, join_keys, "left")
            .withColumn(
                hash_axis, F.pmod(F.xxhash64(*df.columns), _tile_count(hash_axis))
            )
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), _tile_count(replicate_axis) - 1)),
            )
            .drop("_rows", "_columns")
            .repartition(shuffle_partitions(df.sparkSession), *salted_keys)
        )

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), salted_keys
    )
    return joined.drop("_row", "_column")


def _tile_count(axis: str) -> Column:
    return F.coalesce(F.col(f"{axis}s"), F.lit(1))


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the tile grid dimensions for each key producing over 1 / `max_slices` of all matches.

    Fewer than `max_slices` keys can exceed that fraction, which bounds the result size.
    """
    tagged = left.select(*join_keys, F.lit(True).alias("_is_left")).union(
        right.select(*join_keys, F.lit(False))
    )
    key_counts, metrics = materialize_and_measure(
        tagged.groupBy(*join_keys)
        .agg(
            F.count_if("_is_left").alias("_left"),
            F.count_if(~F.col("_is_left")).alias("_right"),
        )
        .withColumn("_matches", F.col("_left").cast("double") * F.col("_right"))
        .filter(F.col("_matches") > min_slice_rows(left)),
        matches=F.sum("_matches"),
    )
    matches_per_tile = max(
        (metrics["matches"] or 0) / max_slices(left), min_slice_rows(left)
    )
    n_tiles = F.col("_matches") / matches_per_tile
    n_tile_rows = F.ceil(F.least(F.col("_left") / matches_per_tile**0.5, n_tiles))
    return key_counts.filter(n_tiles > 1).select(
        *join_keys,
        n_tile_rows.alias("_rows"),
        F.ceil(n_tiles / n_tile_rows).alias("_columns"),
    )
