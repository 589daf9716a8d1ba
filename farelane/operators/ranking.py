"""Top-k lists and full rankings.

`sort_keys` is always a list of ascending sort keys with no ties. Use `descending_key` to sort a
numeric column in descending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.running import count, running

RANK = "rank"

SortKeys = Sequence[Column | str]


def descending_key(name: str) -> Column:
    """Return a sort key that orders a numeric column from largest to smallest."""
    return -F.col(name)


def top_k(
    df: DataFrame, group_keys: Sequence[str], sort_keys: SortKeys, k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so a task sends at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_keys))
    return df.withColumn(RANK, rank).filter(F.col(RANK) <= k)


def best(df: DataFrame, group_keys: Sequence[str], sort_keys: SortKeys) -> DataFrame:
    """Return the top-ranked row of each group."""
    return top_k(df, group_keys, sort_keys, 1).drop(RANK)


def global_top_k(df: DataFrame, sort_keys: SortKeys, k: int) -> DataFrame:
    """Return the first `k` rows of the whole table with a 1-based `rank`."""
    entry = F.struct(
        F.struct(*sort_keys).alias("place"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias(RANK), "col.row.*")
    )


def add_global_rank(df: DataFrame, sort_keys: SortKeys) -> DataFrame:
    """Add a 1-based `rank` over the whole table, computed in parallel."""
    sort_cols = {
        f"_place{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(sort_keys)
    }
    return running(
        df.withColumns(sort_cols), [], list(sort_cols), **{RANK: count()}
    ).drop(*sort_cols)
