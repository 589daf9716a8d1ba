"""Helpers for comparing results independently of row order and the local time zone."""

import math
from collections import Counter

import duckdb
import pyarrow as pa

from farelane.queries import sql

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR"}


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first, with timestamps as naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    normalized_columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    rows = zip(*(column.to_pylist() for column in normalized_columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, column: str, by: str = "seq") -> list:
    return [value for _, value in collect_sorted_rows(df, by, column)]


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("trips", "trip_lines", "trip_messages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _count_rows(rows: list[tuple]) -> Counter:
    """Count occurrences of each row, treating NaN values as equal."""
    return Counter(
        tuple(value if value == value else math.nan for value in row) for row in rows
    )


def assert_matches_statement(result_df, query_name: str, data_dir) -> None:
    """Assert that column names, types and values exactly match the query's SQL run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(sql.load_sql(query_name))
        actual_types = [
            (column, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for column, dtype in result_df.dtypes
        ]
        expected_types = list(zip(reference.columns, map(str, reference.types)))
        assert actual_types == expected_types, f"{actual_types} is not {expected_types}"
        actual = _count_rows(collect_sorted_rows(result_df))
        expected = _count_rows(reference.fetchall())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} of {len(expected)} missing, such as {missing[:3]}"
    )
