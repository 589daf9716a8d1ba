"""The searches that run inside tasks, against plain loops."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.operators import arrays

numbers = st.integers(-6, 6)
groups = st.lists(
    st.lists(st.tuples(numbers, numbers, numbers), min_size=1, max_size=40),
    min_size=1,
    max_size=5,
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def flatten_groups(rows_by_group):
    sizes = [len(rows) for rows in rows_by_group]
    stop = np.repeat(np.cumsum(sizes), sizes)
    return (*np.concatenate(rows_by_group).T, stop - np.repeat(sizes, sizes), stop)


@hypothesis_settings
@given(groups)
def test_first_index_above(rows_by_group):
    values, limits, _, _, stop = flatten_groups(rows_by_group)
    expected = [
        next((j for j in range(i + 1, stop[i]) if values[j] > limit), -1)
        for i, limit in enumerate(limits)
    ]
    after = np.arange(len(values)) + 1
    assert arrays.first_index_above(values, after, stop, limits).tolist() == expected


@hypothesis_settings
@given(groups)
def test_sets_record(rows_by_group):
    values, _, _, start, _ = flatten_groups(rows_by_group)
    expected = [all(values[start[i] : i] < value) for i, value in enumerate(values)]
    assert arrays.is_new_running_max(values, start).tolist() == expected


@hypothesis_settings
@given(groups)
def test_sum_between(rows_by_group):
    values, weights, low, start, _ = flatten_groups(rows_by_group)
    expected = [
        sum(
            weights[j]
            for j in range(start[i], i + 1)
            if low[i] < values[j] <= low[i] + 3
        )
        for i in range(len(values))
    ]
    stop = np.arange(len(values)) + 1
    assert (
        arrays.sum_weights_in_range(values, weights, start, stop, low, low + 3).tolist()
        == expected
    )


def test_chunks_never_split_a_group():
    sizes = [1, 45_000, 3, 9_996, 10_000, 70_000, 2]
    positions = np.concatenate([np.arange(size) + 1 for size in sizes])
    batches = pa.table({"_position": positions}).to_batches(max_chunksize=5_000)
    chunks = [
        chunk["_position"].to_numpy()
        for chunk in arrays._rebatch_by_group(iter(batches))
    ]
    assert len(chunks) > 1 and all(chunk[0] == 1 for chunk in chunks)
    assert np.array_equal(np.concatenate(chunks), positions)
