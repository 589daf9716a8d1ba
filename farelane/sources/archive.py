"""Read and write the archive, a folder of gzipped text files with one trip per line.

Gzip is not splittable, so an archive file may also be a `file=<name>` folder of gzipped part files.
Readers accept both layouts and report the same `file_name` for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.files import Folder
from farelane.session import use_utc
from farelane.sources.tables import create_stream_reader

_LINE_SCHEMA = "raw_line string"
_NAME_MAPPING_PATH = "_names"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all lines under `path` into `file_name` and `raw_line` columns."""
    use_utc(spark)
    lines = spark.read.schema(_LINE_SCHEMA).text(path, recursiveFileLookup=True)
    return _with_file_name(lines, path)


def read_numbered_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive and add a unique `line_id` that increases within each gzipped file."""
    return read_archive(spark, path).withColumn(
        "line_id", F.monotonically_increasing_id()
    )


def stream_archive(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive under `path`. Spark tracks the processed files."""
    return _with_file_name(
        create_stream_reader(spark, _LINE_SCHEMA, files_per_batch).text(path), path
    )


def _with_file_name(lines: DataFrame, path: str) -> DataFrame:
    partition_value_sql = (
        "nullif(regexp_extract(_metadata.file_path, '/file=([^/]+)/[^/]+$'), '')"
    )
    lines = lines.selectExpr(
        f"coalesce({partition_value_sql}, _metadata.file_name) AS file", "raw_line"
    )
    mapping_folder = Folder(lines.sparkSession, path) / _NAME_MAPPING_PATH
    if not mapping_folder.exists():
        return lines.withColumnRenamed("file", "file_name")
    joined_df = lines.join(
        mapping_folder.read(StructType.fromDDL("file string, name string")),
        "file",
        "left",
    )
    return joined_df.selectExpr("coalesce(name, file) AS file_name", "raw_line")


def write_archive(lines: DataFrame, path: str, *parent_partition_cols: str) -> None:
    """Write lines as archive files in `line_id` order, splitting large files into parts.

    File names that are not safe on every file system are hashed, and a sidecar mapping table lets
    readers restore them. `parent_partition_cols` adds partition levels above `file`.
    """
    partition_cols = [*parent_partition_cols, "file"]
    file_name = F.col("file_name")
    is_safe = file_name.rlike(r"\A[\w.-]{1,200}\z")
    safe_name = (
        F.when(is_safe, file_name).otherwise(F.sha2(file_name, 256)).alias("file")
    )
    # Readers strip a byte order mark at the start of a part file; prepend a newline to preserve it.
    line_sql = r"IF(startswith(raw_line, '\ufeff'), '\n' || raw_line, raw_line)"
    (
        lines.select(*parent_partition_cols, safe_name, "line_id", "raw_line")
        .orderBy(*partition_cols, "line_id")
        .selectExpr(*partition_cols, line_sql)
        .write.partitionBy(*partition_cols)
        .text(path, compression="gzip")
    )
    name_mapping_df = lines.filter(~is_safe).select(safe_name, file_name.alias("name"))
    if not name_mapping_df.isEmpty():
        name_mapping_df.distinct().write.parquet(f"{path}/{_NAME_MAPPING_PATH}")
