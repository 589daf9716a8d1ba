"""Operators that run user-defined Python functions instead of column expressions.

All functions are vectorized: they process pandas batches transferred via Arrow, never single rows.
`map_rows`, `filter_rows` and `with_computed_column` support both streaming and batch DataFrames.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.session import shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RowsToRows = Callable[[pd.DataFrame], pd.DataFrame]
RowsToColumn = Callable[[pd.DataFrame], pd.Series]
PairsToRows = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def map_rows(df: DataFrame, func: RowsToRows, schema: str) -> DataFrame:
    """Apply `func` to each batch of rows."""
    return df.mapInPandas(lambda batches: map(func, batches), schema)


def with_computed_column(
    df: DataFrame, func: RowsToColumn, output_col: str, data_type: str
) -> DataFrame:
    """Add `output_col` with the value that `func` computes for each row."""

    @F.pandas_udf(data_type)
    def compute(pdf: pd.DataFrame) -> pd.Series:
        return func(pdf)

    return df.withColumn(output_col, compute(F.struct(*df.columns)))


def filter_rows(df: DataFrame, predicate: RowsToColumn) -> DataFrame:
    """Return the rows for which `predicate` is true."""
    return (
        with_computed_column(df, predicate, "_kept", "boolean")
        .where("_kept")
        .drop("_kept")
    )


def select_matches(
    matches: DataFrame, first_col: str, second_col: str, func: PairsToRows, schema: str
) -> DataFrame:
    """Return one row per match by applying `func` to the two struct columns that hold its rows."""

    @F.pandas_udf(schema)
    def compute(first_pdf: pd.DataFrame, second_pdf: pd.DataFrame) -> pd.DataFrame:
        return func(first_pdf, second_pdf)

    return matches.select(compute(first_col, second_col).alias("_made")).select(
        "_made.*"
    )


def reduce_by_key(df: DataFrame, keys: Sequence[str], func: PairsToRows) -> DataFrame:
    """Reduce to one row per key, using `func` to merge the non-key columns of row pairs.

    `func` must be associative and commutative, because rows are also merged before the shuffle.
    """
    keys = list(keys)

    def reduce_each_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_reduce_pairwise(pdf, keys, func) for pdf in batches)

    def reduce_sorted_batches(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        carryover: list[pd.DataFrame] = []
        for pdf in batches:
            merged = _reduce_pairwise(pd.concat([*carryover, pdf]), keys, func)
            yield merged.iloc[:-1]
            carryover = [merged.iloc[-1:]]
        yield from carryover

    combined = df.mapInPandas(reduce_each_batch, df.schema)
    shuffled = combined.repartition(*keys).sortWithinPartitions(*keys)
    return shuffled.mapInPandas(reduce_sorted_batches, df.schema)


def _reduce_pairwise(
    pdf: pd.DataFrame, keys: list[str], func: PairsToRows
) -> pd.DataFrame:
    """Merge rows pairwise until one remains per key, keeping keys in order of first appearance."""
    value_cols = [name for name in pdf.columns if name not in keys]
    group_ids = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
    pdf = pdf.set_axis(group_ids).sort_index(kind="stable")
    while pdf.index.has_duplicates:
        is_right = pdf.groupby(level=0).cumcount() % 2 == 1
        right_mask, left_mask = (
            is_right.to_numpy(),
            is_right.shift(-1, fill_value=False).to_numpy(),
        )
        left, right = (
            pdf.loc[mask, value_cols].reset_index(drop=True)
            for mask in (left_mask, right_mask)
        )
        merged = func(left, right)
        reduced = pdf[left_mask].assign(
            **{name: merged[name].array for name in value_cols}
        )
        pdf = pd.concat([reduced, pdf[~(left_mask | right_mask)]]).sort_index(
            kind="stable"
        )
    return pdf


def apply_to_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: RowsToRows,
    schema: str | None = None,
    mergeable: bool = False,
) -> DataFrame:
    """Apply `func` to each group, for example to select the rows above a window's mean.

    `func` returns rows with the input schema, or with `schema` if given, in which case the grouping
    columns are added. Each group must fit in memory, so pre-aggregate groups that may be large.
    Alternatively, set `mergeable` if, as with top-k, reapplying `func` to the partial results of any
    split of a group gives the same output. It then runs on salted subgroups first, and only their
    results are merged.
    """
    if schema and mergeable:
        raise ValueError("A mergeable function has to return rows like those it gets.")
    func_schema = StructType.fromDDL(schema) if schema else None

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        result = func(pdf)
        return (
            result.assign(**{name: pdf[name].iloc[0] for name in group_cols})
            if func_schema
            else result
        )

    if mergeable:
        salt = F.pmod(F.xxhash64(*df.columns), shuffle_partitions(df.sparkSession))
        df = df.groupBy(*group_cols, salt).applyInPandas(apply, df.schema)
    output_schema = (
        StructType([*df.select(*group_cols).schema, *func_schema])
        if func_schema
        else df.schema
    )
    return df.groupBy(*group_cols).applyInPandas(apply, output_schema)
