"""Replay historical data into a streaming job for backfills or testing.

The data is split into multi-file deliveries, which are moved into an input folder one at a time.
The generators yield that folder's stream after each delivery, and delete their temporary copy of
the data when they finish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.schema import MESSAGE_ORDER
from farelane.scratch import new_work_folder
from farelane.session import defaults
from farelane.sources.archive import stream_archive, write_archive
from farelane.sources.messages import MessageSource
from farelane.sources.tables import stream_folder

DELIVERIES_SETTING = "spark.farelane.replayDeliveries"
_WRITE_BUFFER_BYTES = 32 << 20


def replay_trips(trips: DataFrame) -> Iterator[DataFrame]:
    """Replay trips in `seq` order."""
    return _replay_in_order(trips, F.col("seq"))


def replay_messages(messages: DataFrame) -> Iterator[DataFrame]:
    """Replay messages in the order the broker received them."""
    return _replay_in_order(messages, F.unix_micros("received_at"))


def replay_backlog(messages: DataFrame) -> Iterator[DataFrame]:
    """Replay all messages as one backlog of files, read in topic order over several batches."""
    spark = messages.sparkSession
    folder = new_work_folder(messages.sparkSession, "replay")
    files_per_batch = spark.sparkContext.defaultParallelism
    try:
        n_files = files_per_batch * _n_deliveries(spark)
        messages.repartitionByRange(n_files, *MESSAGE_ORDER).write.parquet(folder.path)
        for name, file in folder.children("part-").items():
            file.set_date(1000 * (1 + int(name.partition("-")[0])))
        yield MessageSource(folder=folder.path, batch_size=files_per_batch).stream(
            spark
        )
    finally:
        folder.remove()


def replay_archive(lines: DataFrame) -> Iterator[DataFrame]:
    """Replay a table of lines as gzipped files, in no particular order."""
    spark = lines.sparkSession
    bucketed = lines.withColumn(
        "delivery", F.pmod(F.xxhash64("file_name"), _n_deliveries(spark))
    )
    return _stream_deliveries(
        new_work_folder(spark, "replay"),
        lambda path: write_archive(bucketed, path, "delivery"),
        lambda path: stream_archive(spark, path),
    )


def _n_deliveries(spark: SparkSession) -> int:
    return int(spark.conf.get(DELIVERIES_SETTING, "2"))


def _replay_in_order(df: DataFrame, order_col: Column) -> Iterator[DataFrame]:
    spark, order_col = df.sparkSession, order_col.cast("double")
    n_deliveries = _n_deliveries(spark)
    quantiles = [index / n_deliveries for index in range(1, n_deliveries)]
    bounds = df.select(order_col.alias("at")).approxQuantile(
        "at", quantiles, 0.1 / n_deliveries
    )
    delivery_id = sum(((order_col > bound).cast("int") for bound in bounds), F.lit(0))
    return _stream_deliveries(
        new_work_folder(spark, "replay"),
        lambda path: _write_deliveries(
            df.withColumn("delivery", delivery_id), path, n_deliveries
        ),
        lambda path: stream_folder(spark, path, df.schema),
    )


def _write_deliveries(df: DataFrame, path: str, n_deliveries: int) -> None:
    """Write Parquet partitioned by delivery, in one pass and with bounded memory per task.

    Each task keeps one file open per delivery. Otherwise Spark would first sort the task's rows.
    """
    # The copy is read only once, so dictionary encoding is not worth its cost.
    writer = df.write.option("parquet.enable.dictionary", False)
    writer = writer.option(
        "parquet.block.size", _WRITE_BUFFER_BYTES // max(n_deliveries, 1)
    )
    # Spark falls back to sorting as soon as a task has this many files open.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(n_deliveries + 1)}
    with defaults(df.sparkSession, writer_conf):
        writer.partitionBy("delivery").parquet(path)


def _stream_deliveries(
    folder: Folder,
    write: Callable[[str], None],
    open_stream: Callable[[str], DataFrame],
) -> Iterator[DataFrame]:
    staging_dir = folder / "waiting"
    input_dir = folder / "inbox"
    input_dir.create()
    try:
        write(staging_dir.path)
        stream = open_stream(input_dir.path)
        deliveries = staging_dir.children("delivery=")
        for delivery_id in sorted(deliveries, key=int):
            deliveries[delivery_id].move_to(input_dir / f"delivery-{delivery_id}")
            yield stream
    finally:
        folder.remove()
