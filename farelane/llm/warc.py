"""Read and write WARC files (ISO 28500) with Spark's text data source.

Records are streamed one at a time, so no file is ever held in memory, and uncompressed files are
split across tasks. Records are located by delimiter rather than by Content-Length, so a corrupt
header does not hide the records after it. As a result, a payload that itself contains WARC records
is read as several records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.scratch import materialize

VERSION = "1.1"
LINE_END = "\r\n"
RECORD_END = 2 * LINE_END

_FIRST_LINE_BYTES = len(f"WARC/{VERSION}{LINE_END}")
_BOUNDARY_BYTES = len(RECORD_END) + _FIRST_LINE_BYTES


def build_resource_record(
    key: Column, url: Column, html: Column, captured_at: datetime
) -> Column:
    """Serialize a page as a WARC record, without the trailing CRLFs. `captured_at` must be in UTC.

    The record id is derived from `key` and the page. A null URL or page is treated as empty, and
    line breaks in a URL are percent-encoded.
    """
    url = F.coalesce(url, F.lit(""))
    html = F.coalesce(html, F.lit(""))
    digest = F.md5(
        F.concat_ws(" ", key.cast("string"), url, F.xxhash64(html).cast("string"))
    )
    uuid = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    escaped_url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": escaped_url,
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(html).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in headers.items())
    return F.concat_ws(LINE_END, F.lit(f"WARC/{VERSION}"), *lines, F.lit(""), html)


def write_archives(records: DataFrame, path: str, compressed: bool = True) -> None:
    """Write rows of `archive`, `order` and `record` into a new folder, one file per archive."""
    (
        records.repartition("archive")
        .sortWithinPartitions("archive", "order")
        .select("archive", "record")
        .write.partitionBy("archive")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(path, compression="gzip" if compressed else None, lineSep=RECORD_END)
    )


def read_archives(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """Read each `record` under `path` with its `archive` and `piece` metadata for `with_offsets`.

    All files must use the given `version`, 1.0 or 1.1. The archive name comes from the `archive=`
    partition folder, or else the file name, and must be unique. A corrupt gzip file is read as far
    as it can be decoded, so an audit can locate the corruption. An empty file yields no records.
    """
    version_line = f"WARC/{version}{LINE_END}"
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    partition_value = F.regexp_extract(
        "_metadata.file_path", "/archive=([^/]*)/[^/]*$", 1
    )
    archive = F.coalesce(F.nullif(partition_value, F.lit("")), "_metadata.file_name")
    record_metadata = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        F.octet_length("value").alias("size"),
    )
    # The reader strips delimiters, so only a file's first record keeps its version line.
    has_version_line = F.col("value").startswith(version_line)
    record = F.when(has_version_line, F.col("value")).otherwise(
        F.concat(F.lit(version_line), "value")
    )
    df = reader.text(path, lineSep=RECORD_END + version_line)
    return df.select(
        archive.alias("archive"), record_metadata.alias("piece"), record.alias("record")
    )


def with_offsets(records: DataFrame) -> DataFrame:
    """Replace `piece` with the record's `offset` and `length` in the uncompressed file.

    This shuffles the rows, so drop `record` first if it is no longer needed. Sizes are summed
    within each split and then across a file's splits.
    """
    df = records.selectExpr("*", "piece.split", "piece.order", "piece.size").drop(
        "piece"
    )
    df = materialize(
        df.withColumn("size", F.col("size").cast("long") + _BOUNDARY_BYTES)
    )
    archive_window = Window.partitionBy("archive")
    splits = (
        df.groupBy("archive", "split")
        .agg(F.sum("size").alias("bytes"))
        .withColumn(
            "before",
            F.sum("bytes").over(archive_window.orderBy("split")) - F.col("bytes"),
        )
        .withColumn("file_size", F.sum("bytes").over(archive_window) - _BOUNDARY_BYTES)
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("archive", "split").orderBy("order")
    )
    return (
        df.join(splits, ["archive", "split"])
        .withColumn("stop", F.col("before") + cumulative_size - _FIRST_LINE_BYTES)
        .withColumn("offset", F.expr("greatest(0, stop - size)"))
        .withColumn("length", F.expr("least(stop, file_size) - offset"))
        .drop("split", "order", "size", "bytes", "before", "file_size", "stop")
    )


def extract_header(record: Column, name: str) -> Column:
    """Return the value of a header field, or null if it is missing."""
    headers = F.substring_index(record, RECORD_END, 1)
    return F.get(
        F.regexp_extract_all(headers, F.lit(rf"(?i)\r\n\Q{name}\E: *([^\r]*)"), 1), 0
    )


def extract_content(record: Column) -> Column:
    """Return the Content-Length bytes after the header, or null if the record is truncated."""
    content_start = (
        F.octet_length(F.substring_index(record, RECORD_END, 1)) + len(RECORD_END) + 1
    )
    content_length = extract_header(record, "Content-Length").try_cast("int")
    is_complete = content_length <= F.octet_length(record) - content_start + 1
    return F.when(
        is_complete, F.substr(record.cast("binary"), content_start, content_length)
    )
