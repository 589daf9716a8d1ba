"""Console output for monitoring a job. The stored tables hold the complete results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_label(df: DataFrame, label: str) -> DataFrame:
    """Prepend a `label` column identifying the report that the rows belong to."""
    return df.select(F.lit(label).alias("label"), "*")


def print_lines(df: DataFrame, line_expr: Column) -> None:
    """Print one line per row, fetching one partition at a time to the driver."""
    for (line,) in df.select(line_expr).toLocalIterator():
        print(line)


def print_table(df: DataFrame) -> None:
    """Print the header and all rows in pipe-delimited format."""
    print(f"|{'|'.join(df.columns)}|")
    cells = (F.coalesce(df[name].cast("string"), F.lit("NULL")) for name in df.columns)
    print_lines(df, F.concat_ws("|", F.lit(""), *cells, F.lit("")))


def print_rankings(ranked_df: DataFrame, label: str, entry_expr: Column) -> None:
    """Print one line per window of a top-k table."""
    entries = F.sort_array(F.collect_list(F.struct("rank", entry_expr.alias("entry"))))[
        "entry"
    ]
    lines = (
        ranked_df.groupBy("window_start")
        .agg(F.concat_ws(" ", F.lit(label), "window_start", entries).alias("line"))
        .orderBy("window_start")
    )
    print_lines(lines, F.col("line"))
