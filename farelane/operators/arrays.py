"""Per-slice searches that SQL window functions cannot express, run with NumPy on the executors.

Spark shuffles and sorts the rows. A task holds whole slices in memory, one chunk at a time, and
`slicing.max_slice_rows` bounds their size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.operators.slicing import SLICE, SlicePlan

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POSITION = "_position"
_CHUNK_ROWS = 30_000

SliceFunction = Callable[[pa.Table, np.ndarray, np.ndarray], list[pa.Array]]


def apply_to_slices(
    sliced_df: DataFrame, slice_plan: SlicePlan, func: SliceFunction, added_schema: str
) -> DataFrame:
    """Append the columns computed by `func`; `added_schema` gives their names and types as DDL.

    `func` receives sorted rows and, for each row, the index range `[start, stop)` of its
    (key, slice) group.
    """
    new_fields = StructType.fromDDL(added_schema).fields
    schema = StructType(sliced_df.schema.fields + new_fields)
    names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            offsets = np.append(
                np.flatnonzero(table[_POSITION].to_numpy() == 1), len(table)
            )
            start, stop = (
                np.repeat(bounds, np.diff(offsets))
                for bounds in (offsets[:-1], offsets[1:])
            )
            columns = [*table.columns[:-1], *func(table, start, stop)]
            yield from pa.table(columns, names=names).to_batches()

    return (
        slice_plan.share_out(sliced_df)
        .withColumn(_POSITION, F.row_number().over(slice_plan.window()))
        .sortWithinPartitions(*slice_plan.keys, SLICE, *slice_plan.order)
        .mapInArrow(append_columns, schema)
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine sorted batches into chunks that end on group boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        group_starts = np.flatnonzero(batch[_POSITION].to_numpy() == 1)
        if len(group_starts) and sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, group_starts[-1])]
            ).combine_chunks()
            buffer = [batch.slice(group_starts[-1])]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def first_index_above(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Return each query's first index in `[start, stop)` with a value above its threshold, or -1.

    The search is vectorized across queries. It skips aligned blocks whose maximum does not exceed
    the threshold, first in increasing and then in decreasing block size.
    """
    maxima = [values]
    for _ in range(int((stop - start).max(initial=0)).bit_length()):
        maxima.append(np.maximum.reduceat(maxima[-1], np.arange(0, len(maxima[-1]), 2)))
    levels = list(enumerate(maxima))
    pos = start.astype(np.int64)
    for ascending, ordered_levels in ((True, levels), (False, reversed(levels))):
        for level, block_maxima in ordered_levels:
            width = 1 << level
            aligned = pos % (2 * width) == width if ascending else pos % width == 0
            can_skip = block_maxima.take(pos >> level, mode="clip") <= threshold
            pos += width * (aligned & can_skip & (pos < stop))
    return np.where(pos < stop, pos, -1)


def is_new_running_max(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Return a mask of the values strictly greater than all preceding values in their group."""
    rank = np.unique(values, return_inverse=True)[1] + start * len(values)
    return np.append(True, rank[1:] > np.maximum.accumulate(rank)[:-1])


def sum_weights_in_range(
    values: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """For each query, sum the weights at indexes in `[start, stop)` with values in `(low, high]`.

    Traverses a wavelet matrix one rank bit at a time, vectorized across queries.
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    rank_bounds = np.searchsorted(distinct, np.stack([low, high]), side="right")
    index_bounds = np.stack([start, stop])[:, None, :].repeat(2, axis=1)
    weight_below = np.zeros(rank_bounds.shape, dtype=np.int64)
    for bit in reversed(range(len(distinct).bit_length())):
        is_zero = (ranks >> bit) & 1 == 0
        zero_counts = np.append(0, np.cumsum(is_zero))
        zero_weights = np.append(0, np.cumsum(weights * is_zero))
        is_bit_set = (rank_bounds >> bit) & 1 == 1
        weight_below += is_bit_set * (
            zero_weights[index_bounds[1]] - zero_weights[index_bounds[0]]
        )
        zeros_before = zero_counts[index_bounds]
        index_bounds = np.where(
            is_bit_set, zero_counts[-1] + index_bounds - zeros_before, zeros_before
        )
        sort_order = np.argsort(~is_zero, kind="stable")
        ranks = ranks[sort_order]
        weights = weights[sort_order]
    return weight_below[1] - weight_below[0]
