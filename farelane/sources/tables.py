"""Readers for Parquet tables and folders, always with an explicit schema.

Stored timestamps have no time zone and are treated as UTC, so every reader sets the session to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from farelane import schema
from farelane.session import use_utc


def read_table(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(table_schema).parquet(path)


def create_stream_reader(
    spark: SparkSession,
    table_schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    use_utc(spark)
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(table_schema)
    return reader.options(recursiveFileLookup=True, maxFileAge="365000d", **rate_limit)


def stream_folder(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that appear anywhere under `path`.

    A micro-batch reads all new files, so deliveries stay in order if each is moved into place as a
    single file or folder. With `files_per_batch`, a backlog is split into batches by modification
    time, which must then match the intended file order.
    """
    return create_stream_reader(spark, table_schema, files_per_batch).parquet(path)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/trips.parquet", schema.TRIPS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/trip_lines.parquet", schema.LINES)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/trip_messages.parquet", schema.MESSAGES)


def create_empty_df(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], table_schema).limit(0)
