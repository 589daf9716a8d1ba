"""Range partitioning of hot keys into consecutive slices, for order-dependent operations.

A window over `partitionBy(key)` sends each key to one task, and random salting would break the
row order. Hot keys are salted by range instead: boundaries split their rows into consecutive
slices, each slice is processed independently, and small per-slice summaries combine the results.

Boundaries come from a sample. They only affect load balancing: any boundaries give the same,
complete result. Because they follow the data distribution, they handle skew by time and by key.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelane.scratch import materialize_and_measure
from farelane.session import shuffle_partitions

SLICE = "_slice"
_HOT_KEY = "_hot_key"

MIN_SLICE_ROWS_SETTING = "spark.farelane.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000
MAX_SLICE_ROWS_SETTING = "spark.farelane.maxSliceRows"
_DEFAULT_MAX_SLICE_ROWS = 1_000_000
TASK_ROWS_SETTING = "spark.farelane.taskRows"
_DEFAULT_TASK_ROWS = 500_000
_MAX_BROADCAST_SLICES = 500_000
_SAMPLES_PER_SLICE = 25
_SLICES_PER_PARTITION = 8
_MIN_PARTITIONS = 8


def max_slices(df: DataFrame) -> int:
    """Return the slice count that saturates the cluster, based on cluster size, not data size."""
    return _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)


def min_slice_rows(df: DataFrame) -> int:
    """Return the row count below which splitting is not worth the overhead."""
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )


def max_slice_rows(df: DataFrame) -> int:
    """Return the upper bound on mean rows per slice, regardless of input size."""
    return int(
        df.sparkSession.conf.get(MAX_SLICE_ROWS_SETTING, str(_DEFAULT_MAX_SLICE_ROWS))
    )


def get_task_count(df: DataFrame, n_rows: int) -> int:
    """Return the task count for sorting `n_rows` rows, at least the shuffle partition count."""
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))
    )
    return max(shuffle_partitions(df.sparkSession), math.ceil(n_rows / rows_per_task))


def share_out(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about `n_rows` rows by `keys` to bound the task size of a window or join.

    Applies only if the session has too few shuffle partitions, and replaces that step's shuffle.
    """
    n_tasks = get_task_count(df, n_rows)
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > shuffle_partitions(df.sparkSession)
        else df
    )


@dataclass(frozen=True)
class SlicePlan:
    """A plan for splitting a DataFrame's hot keys by ascending `order`, with nulls first.

    Slice 0 holds all unsplit keys. Each hot key has its own range of consecutively numbered,
    non-empty slices. With no keys, the whole table is treated as one key.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Row count, estimated from the sample.
    size: int = 0
    hot_keys: DataFrame | None = None
    # First and last slice of each slice's key, indexed by slice number.
    firsts: Sequence[int] = (0,)
    lasts: Sequence[int] = (0,)
    # For each order column, the row's value and an array of slice lower bounds.
    starts: Sequence[tuple[Column, Column]] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> SlicePlan:
        """Plan up to a few slice boundaries per task, or one per `max_slice_rows` if that is more.

        `order` must be unique within a key.
        """
        n_rows, boundaries = _find_slice_boundaries(df, keys, order)
        if not boundaries:
            return cls(tuple(keys), tuple(order), n_rows)
        first_slices, last_slices, positions = [0], [0], [None]
        for key_boundaries in boundaries["cuts"].to_pylist():
            first_slice = len(positions)
            n_slices = len(key_boundaries) + 1
            first_slices += [first_slice] * n_slices
            last_slices += [first_slice + n_slices - 1] * n_slices
            positions += [
                None,
                *(tuple(boundary.values()) for boundary in key_boundaries),
            ]
        starts = [
            (
                value,
                _array_literal(
                    [position and position[index] for position in positions], data_type
                ),
            )
            for index, (value, data_type) in enumerate(
                _normalize_order_columns(df, order)
            )
        ]
        first_slice_by_key = {
            _HOT_KEY: boundaries[_HOT_KEY],
            SLICE: pa.array(sorted(set(first_slices[1:])), pa.int32()),
        }
        hot_keys = df.sparkSession.createDataFrame(pa.table(first_slice_by_key))
        return cls(
            tuple(keys),
            tuple(order),
            n_rows,
            hot_keys,
            first_slices,
            last_slices,
            starts,
        )

    @property
    def is_cut(self) -> bool:
        return self.hot_keys is not None

    def per_slice(self, summaries: DataFrame) -> DataFrame:
        """Broadcast a table with at most one row per slice, unless there are too many slices."""
        return (
            F.broadcast(summaries)
            if len(self.firsts) <= _MAX_BROADCAST_SLICES
            else summaries
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column with each row's slice number."""
        if SLICE in df.columns:
            raise ValueError(
                f"The rows are sliced already; rename their {SLICE} column first."
            )
        if self.keys and not self.is_cut:
            return df.withColumn(SLICE, F.lit(0))
        if self.keys:
            join_condition = F.expr(
                " AND ".join(f"{name} <=> {_HOT_KEY}.{name}" for name in self.keys)
            )
            source_df = df.join(self.per_slice(self.hot_keys), join_condition, "left")
            first_slice = F.col(SLICE)
            slice_id = F.when(
                first_slice.isNotNull(), self._search(first_slice)
            ).otherwise(0)
        else:
            source_df = df
            slice_id = self._search(F.lit(1)) if self.is_cut else F.lit(0)
        # `explode` blocks predicate pushdown, which could otherwise evaluate the search twice.
        return source_df.select(*df.columns, F.explode(F.array(slice_id)).alias(SLICE))

    def _search(self, first_slice: Column) -> Column:
        """Find a row's slice by binary search, starting from its key's `first_slice`."""

        def advance(current: Column, step: Column) -> Column:
            candidate = current + step
            meets_lower_bound = F.lit(True)
            for value, lower_bounds in reversed(self.starts):
                lower_bound = F.get(lower_bounds, candidate)
                is_above_bound = F.coalesce(lower_bound < value, lower_bound.isNull())
                meets_lower_bound = F.when(
                    lower_bound.eqNullSafe(value), meets_lower_bound
                ).otherwise(is_above_bound)
            is_same_key = candidate <= _array_lookup(self.lasts, current)
            return F.when(is_same_key & meets_lower_bound, candidate).otherwise(current)

        max_boundaries = max(map(operator.sub, self.lasts, self.firsts))
        steps = [1 << bit for bit in reversed(range(max_boundaries.bit_length()))]
        return F.aggregate(_array_literal(steps, "int"), first_slice, advance)

    def share_out(self, sliced: DataFrame) -> DataFrame:
        """Repartition sliced rows for `window` as needed to keep memory per task bounded."""
        # Spark drops a constant slice from the window spec, so partitioning by it would not
        # satisfy the window's required distribution.
        keys = self.keys if self.keys and not self.is_cut else (*self.keys, SLICE)
        return share_out(sliced, self.size, *keys)

    def window(self) -> WindowSpec:
        """Return a window partitioned by key and slice, sorted by `order`."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def first_of_key(self) -> Column:
        """Return the first slice of a row's key, which uniquely identifies a hot key."""
        return _array_lookup(self.firsts, F.col(SLICE))

    def last_of_key(self) -> Column:
        """Return the last slice of a row's key."""
        return _array_lookup(self.lasts, F.col(SLICE))

    def resumes(self) -> Column:
        """Return whether a row's key has an earlier slice."""
        return F.col(SLICE) > self.first_of_key()

    def continues(self) -> Column:
        """Return whether a row's key has a later slice."""
        return F.col(SLICE) < self.last_of_key()


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal from JSON, using one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{data_type}>")


def _array_lookup(values: Sequence[int], index: Column) -> Column:
    return F.get(_array_literal(values, "int"), index)


def _normalize_order_columns(
    df: DataFrame, order: Sequence[str]
) -> list[tuple[Column, str]]:
    """Return the order columns and their types, converting timestamps and dates to integers."""
    dtypes = dict(df.dtypes)
    integer_conversions = {
        "timestamp": (F.unix_micros, "bigint"),
        "date": (F.unix_date, "int"),
    }
    conversions = (
        integer_conversions.get(dtypes[name], (F.col, dtypes[name])) for name in order
    )
    return [
        (convert(name), data_type)
        for name, (convert, data_type) in zip(order, conversions)
    ]


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[int, pa.Table | None]:
    """Return the estimated row count and boundaries that split each hot key into even slices.

    A key is hot if it has enough rows for two slices and exceeds either the average shuffle
    partition size or the maximum slice size.
    """
    max_rows = max_slice_rows(df)
    min_rows = min(min_slice_rows(df), max_rows)
    stride = min(_SAMPLES_PER_SLICE, min_rows)
    key = F.struct(*keys) if keys else F.lit(0)
    position = F.struct(*(value for value, _ in _normalize_order_columns(df, order)))
    sample = df.sample(fraction=stride / min_rows, seed=0)
    sample, metrics = materialize_and_measure(
        sample.select(key.alias(_HOT_KEY), position.alias("at")), size=F.count("*")
    )
    n_rows = metrics["size"] * min_rows // stride
    n_tasks = get_task_count(df, n_rows)
    subsample_size = min(metrics["size"], stride * _SLICES_PER_PARTITION * n_tasks)
    subsample_size = max(subsample_size, metrics["size"] * min_rows // max_rows)
    if subsample_size < 2 * stride:
        return n_rows, None
    hot_threshold = subsample_size // max(n_tasks, _MIN_PARTITIONS)
    hot_threshold = min(
        hot_threshold,
        subsample_size * max_rows * stride // (metrics["size"] * min_rows),
    )
    return n_rows, (
        sample.sample(fraction=subsample_size / metrics["size"], seed=1)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {_HOT_KEY} ORDER BY at) - 1 AS nth",
            f"count(*) OVER (PARTITION BY {_HOT_KEY}) AS n",
        )
        .filter(
            f"n > {hot_threshold} AND nth BETWEEN 1 AND n - {stride} AND pmod(nth, {stride}) = 0"
        )
        .groupBy(_HOT_KEY)
        .agg(F.sort_array(F.collect_set("at")).alias("cuts"))
        .toArrow()
    )
