"""Next-greater-element searches and chains over ordered rows.

Queries are first resolved within each slice. An unresolved query continues in the first later
slice whose maximum exceeds its threshold, where the match must be a row that sets a new running
maximum for that slice. As a result, no task processes an entire hot key, and the number of passes
is independent of chain length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.arrays import (
    apply_to_slices,
    first_index_above,
    is_new_running_max,
)
from farelane.operators.running import min_aggregate, running
from farelane.operators.slicing import SLICE, SlicePlan
from farelane.scratch import materialize

_THRESHOLD = "_threshold"
_IS_RECORD = "_is_record"
_FOUND = "_found"
_FOUND_IN = "_found_in"
_CHAIN_COLUMNS = ("chain", "chain_length", "chain_end")
_CHAIN_SCHEMA = "chain array<bigint>, chain_length bigint, chain_end bigint"


def find_next_above_threshold(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    threshold: Column,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the id of the key's next row whose `value_col` exceeds `threshold`.

    Values and thresholds must be numeric and not null or NaN. Ids must be 64-bit integers.
    """

    def search_within_slices(
        table: pa.Table, start: np.ndarray, stop: np.ndarray
    ) -> list[pa.Array]:
        values, ids, thresholds = (
            table[col].to_numpy() for col in (value_col, id_col, _THRESHOLD)
        )
        match_idx = first_index_above(
            values, np.arange(len(table)) + 1, stop, thresholds
        )
        return [
            pa.array(ids[match_idx], mask=match_idx < 0),
            pa.array(is_new_running_max(values, start)),
        ]

    slice_plan = SlicePlan.of(df, keys, order_cols)
    sliced_df = slice_plan.assign(df.withColumn(_THRESHOLD, threshold))
    result = apply_to_slices(
        sliced_df,
        slice_plan,
        search_within_slices,
        f"{output_col} bigint, {_IS_RECORD} boolean",
    )
    if slice_plan.is_cut:
        result = materialize(result)
        is_unresolved = slice_plan.continues() & F.col(output_col).isNull()
        matches = _search_later_slices(
            result, is_unresolved, slice_plan, value_col, F.col(id_col)
        )
        resolved = result.where(is_unresolved).join(
            matches, [SLICE, _THRESHOLD], "left"
        )
        resolved = resolved.withColumn(output_col, F.col(_FOUND)).select(result.columns)
        result = result.where(~is_unresolved).union(resolved)
    return result.select(*df.columns, output_col)


def build_next_greater_chains(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    id_col: str,
    steps: int,
) -> DataFrame:
    """Build each row's chain by repeatedly moving to the key's next row with a greater `value_col`.

    Adds `chain`, the ids of the first `steps` rows visited, starting with the row itself;
    `chain_length`, the total number of rows visited; and `chain_end`, the id of the last row.
    """

    def build_local_chains(
        table: pa.Table, start: np.ndarray, stop: np.ndarray
    ) -> list[pa.Array]:
        values = table[value_col].to_numpy()
        ids = table[id_col].to_numpy()
        row_idx = np.arange(len(table))
        match_idx = first_index_above(values, row_idx + 1, stop, values)
        successor = np.where(match_idx < 0, row_idx, match_idx)
        end = successor
        hops = (match_idx >= 0).astype(np.int64)
        while hops[end].any():
            end, hops = end[end], hops + hops[end]
        visited = [row_idx]
        for _ in range(steps - 1):
            visited.append(successor[visited[-1]])
        is_valid_step = np.arange(steps) <= hops[:, None]
        offsets = np.append(0, np.cumsum(is_valid_step.sum(axis=1)))
        chain = pa.ListArray.from_arrays(
            offsets, ids[np.column_stack(visited)[is_valid_step]]
        )
        scalar_cols = (
            hops + 1,
            ids[end],
            values[end].astype(float),
            is_new_running_max(values, start),
        )
        return [chain, *map(pa.array, scalar_cols)]

    slice_plan = SlicePlan.of(df, keys, order_cols)
    added_schema = f"{_CHAIN_SCHEMA}, {_THRESHOLD} double, {_IS_RECORD} boolean"
    result = apply_to_slices(
        slice_plan.assign(df), slice_plan, build_local_chains, added_schema
    )
    if slice_plan.is_cut:
        result = materialize(result)
        is_unresolved = slice_plan.continues()
        suffixes = _compute_chain_suffixes(result, slice_plan, value_col, steps)
        resolved = result.where(is_unresolved).join(
            suffixes, [SLICE, _THRESHOLD], "left"
        )
        result = result.where(~is_unresolved).union(
            _append_chain_suffix(resolved, steps).select(result.columns)
        )
    return result.select(*df.columns, *_CHAIN_COLUMNS)


def _search_later_slices(
    slice_results: DataFrame,
    is_unresolved: Column,
    slice_plan: SlicePlan,
    value_col: str,
    payload: Column,
) -> DataFrame:
    """Return `payload` of the first match in a later slice for each unresolved (slice, threshold).

    Queries with no match produce no row. The maxima, one value per slice, are sent to the tasks in
    the UDF closure.
    """
    candidates = slice_results.where(slice_plan.resumes() & F.col(_IS_RECORD)).select(
        F.col(SLICE).alias(_FOUND_IN),
        F.col(value_col).alias(_THRESHOLD),
        F.struct(value_col, payload.alias("wanted")).alias(_FOUND),
    )
    maxima_table = candidates.groupBy(_FOUND_IN).agg(F.max(_THRESHOLD)).toArrow()
    slice_ids, max_values = (column.to_numpy() for column in maxima_table.columns)
    stops = np.array(slice_plan.lasts) + 1
    slice_maxima = np.zeros(len(stops), max_values.dtype)
    slice_maxima[slice_ids] = max_values

    @F.pandas_udf("int")
    def find_next_slice_above(slice_id: pd.Series, threshold: pd.Series) -> pd.Series:
        slice_id = slice_id.to_numpy()
        threshold = threshold.to_numpy()
        return pd.Series(
            first_index_above(slice_maxima, slice_id + 1, stops[slice_id], threshold)
        )

    queries = (
        slice_results.where(is_unresolved)
        .select(SLICE, _THRESHOLD)
        .distinct()
        .withColumn(_FOUND_IN, find_next_slice_above(SLICE, _THRESHOLD))
        .withColumnRenamed(SLICE, "_asker")
    )
    # Scan each slice in descending value order, so a query matches the smallest candidate above
    # its threshold.
    combined = materialize(queries.unionByName(candidates, allowMissingColumns=True))
    combined = combined.where(F.col(_FOUND_IN) > 0).withColumns(
        {"_depth": -F.col(_THRESHOLD), _IS_RECORD: F.isnull("_asker")}
    )
    matched = running(
        combined,
        [_FOUND_IN],
        ["_depth", _IS_RECORD, "_asker"],
        _lowest=min_aggregate(_FOUND),
    )
    return matched.where(~F.col(_IS_RECORD)).select(
        F.col("_asker").alias(SLICE),
        _THRESHOLD,
        _FOUND_IN,
        F.col("_lowest.wanted").alias(_FOUND),
    )


def _compute_chain_suffixes(
    slice_results: DataFrame, slice_plan: SlicePlan, value_col: str, steps: int
) -> DataFrame:
    """Compute `_rest`, the remainder of a chain after it exits a slice at a given threshold.

    A chain that enters a slice always exits at the slice's maximum. After its next segment, every
    chain therefore follows links between slice maxima, of which there is at most one per slice.
    """
    matches = _search_later_slices(
        slice_results,
        slice_plan.continues(),
        slice_plan,
        value_col,
        F.struct(*_CHAIN_COLUMNS, _THRESHOLD),
    )
    segments = materialize(
        matches.select(
            SLICE,
            _THRESHOLD,
            _FOUND_IN,
            F.col(_FOUND)[_THRESHOLD].alias("_peak"),
            *(F.col(_FOUND)[field].alias(field) for field in _CHAIN_COLUMNS),
        )
    )
    slice_maxima = segments.select(
        F.col(_FOUND_IN).alias(SLICE), F.col("_peak").alias(_THRESHOLD)
    )
    links = segments.join(
        slice_plan.per_slice(slice_maxima.distinct()), [SLICE, _THRESHOLD], "left_semi"
    )

    def concat_links(key_links: pd.DataFrame) -> pd.DataFrame:
        suffixes: dict[int, tuple[list[int], int, int]] = {}
        links_desc = key_links.sort_values(SLICE, ascending=False)[
            [SLICE, _FOUND_IN, *_CHAIN_COLUMNS]
        ]
        for slice_id, next_slice_id, chain, length, end in links_desc.itertuples(
            index=False
        ):
            suffix_ids, suffix_length, end = suffixes.get(next_slice_id, ([], 0, end))
            suffixes[slice_id] = (
                [*chain, *suffix_ids][:steps],
                length + suffix_length,
                end,
            )
        return pd.DataFrame(
            [(slice_id, *suffix) for slice_id, suffix in suffixes.items()]
        )

    suffixes = (
        links.withColumn("_key", slice_plan.first_of_key())
        .groupBy("_key")
        .applyInPandas(concat_links, f"{_FOUND_IN} int, {_CHAIN_SCHEMA}")
        .select(_FOUND_IN, F.struct(*_CHAIN_COLUMNS).alias("_rest"))
    )
    full_suffixes = _append_chain_suffix(
        segments.join(slice_plan.per_slice(suffixes), _FOUND_IN, "left"), steps
    )
    return full_suffixes.select(
        SLICE, _THRESHOLD, F.struct(*_CHAIN_COLUMNS).alias("_rest")
    )


def _append_chain_suffix(chains: DataFrame, steps: int) -> DataFrame:
    return chains.withColumns(
        {
            "chain": F.expr(
                f"coalesce(slice(concat(chain, _rest.chain), 1, {steps}), chain)"
            ),
            "chain_length": F.expr("chain_length + coalesce(_rest.chain_length, 0)"),
            "chain_end": F.expr("coalesce(_rest.chain_end, chain_end)"),
        }
    ).drop("_rest")
