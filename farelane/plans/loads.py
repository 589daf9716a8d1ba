"""Load archive lines and broker messages into typed, persistent tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.operators.joins import lookup_join
from farelane.operators.ranking import best
from farelane.schema import EVENT_TIME, MESSAGE_ORDER, RECORD, RECORD_FIELDS
from farelane.scratch import materialize, materialize_and_measure, temporary_checkpoints
from farelane.sinks.runs import current_run, draft_in, new_run
from farelane.sinks.tables import UpsertTable, collect_days
from farelane.sources.archive import read_archive
from farelane.sources.lines import (
    ERROR_COLUMNS,
    decode_lines,
    is_valid_record,
    parse_trips,
    assert_valid_record,
)
from farelane.sources.messages import sound_messages

TRIP_KEY = ("medallion", "hack_license", "pickup_datetime", EVENT_TIME)


@dataclass(frozen=True)
class LoadResult:
    """The output tables of a load. Every non-empty input line is in one of them."""

    trips: DataFrame
    quarantine: DataFrame


def load_lines(lines: DataFrame, output: str) -> LoadResult:
    """Write valid lines as typed trips and quarantine the rest, replacing the previous load.

    Invalid lines never fail the job. Both tables keep the other columns of `lines`, such as the
    file name.
    """
    folder = Folder(lines.sparkSession, output)
    metadata_columns = [name for name in lines.columns if name != "raw_line"]
    decoded = _clear_valid_raw_lines(decode_lines(lines, "raw_line"))
    schemas = {
        "trips": decoded.select(*metadata_columns, *RECORD_FIELDS).schema,
        "quarantine": decoded.select(
            *metadata_columns, *ERROR_COLUMNS, "raw_line"
        ).schema,
    }
    target_table = F.when(is_valid_record(), "trips").otherwise("quarantine")
    with new_run(folder) as run, draft_in(run) as staging_dir:
        decoded.withColumn("table", target_table).write.parquet(
            staging_dir.path, partitionBy="table"
        )
        for name in schemas:
            partition_dir = staging_dir / f"table={name}"
            partition_dir.create()
            partition_dir.move_to(run / name)
    committed_run = current_run(folder)
    return LoadResult(
        **{
            name: (committed_run / name).read(schema)
            for name, schema in schemas.items()
        }
    )


def _clear_valid_raw_lines(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("raw_line", F.when(~is_valid_record(), F.col("raw_line")))


def load_archive(spark: SparkSession, archive: str, output: str) -> LoadResult:
    """Run `load_lines` on a folder of gzipped files."""
    return load_lines(read_archive(spark, archive), output)


def load_lines_strict(lines: DataFrame, output: str, fail: bool = False) -> DataFrame:
    """Load trips only from files with no invalid lines, and return a report on every file.

    Durations must be whole seconds. If `fail` is set, the first invalid line found fails the job
    with an error that quotes it, and the previous load remains current.
    """
    folder = Folder(lines.sparkSession, output)
    decoded = decode_lines(lines, "raw_line", whole_seconds=True)
    if fail:
        decoded = decoded.filter(assert_valid_record("raw_line"))
    with temporary_checkpoints(), new_run(folder) as run:
        decoded = materialize(decoded.drop("raw_line"))
        empty_lines = lines.filter("raw_line = ''").select("file_name")
        file_stats = (
            decoded.unionByName(empty_lines, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.expr("count(n_fields) AS n_lines"),
                F.expr("count(reason) AS n_bad"),
                F.expr("min(IF(reason IS NULL, NULL, line_id)) AS first_bad_line_id"),
            )
            .withColumn("accepted", F.col("n_bad") == 0)
        )
        file_stats.write.parquet((run / "files").path)
        stored_file_stats = (run / "files").read(file_stats.schema)
        trips = lookup_join(
            decoded, stored_file_stats, ["file_name"], matches="n_lines"
        )
        trips = trips.filter("accepted").select("file_name", "line_id", *RECORD_FIELDS)
        trips.write.parquet((run / "trips").path)
    committed_run = current_run(folder)
    loaded_counts = (
        (committed_run / "trips").read(trips.schema).groupBy("file_name").count()
    )
    report = (
        (committed_run / "files")
        .read(file_stats.schema)
        .join(loaded_counts, "file_name", "left")
    )
    return report.select(*file_stats.columns, F.zeroifnull("count").alias("n_loaded"))


class TripHistory:
    """A table holding the latest version of each trip, upserted from the archive or the feed.

    Feed messages take precedence over archive lines, and within a source the latest record is
    kept. Each row stores its source position, so merges are idempotent and order-independent. A
    merge rewrites only the affected day partitions and replaces each atomically, so an
    interrupted merge leaves the table readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        metadata_schema = "received_at timestamp, msg_partition bigint, msg_offset bigint, line_id bigint"
        self._table = UpsertTable(
            Folder(spark, path), f"{RECORD.toDDL()}, {metadata_schema}", EVENT_TIME
        )

    def merge_lines(self, lines: DataFrame) -> None:
        self._merge(parse_trips(lines, "raw_line").select(*RECORD_FIELDS, "line_id"))

    def merge_messages(self, messages: DataFrame) -> None:
        self._merge(sound_messages(messages))

    def _merge(self, updates: DataFrame) -> None:
        latest_first = [F.desc_nulls_last(name) for name in (*MESSAGE_ORDER, "line_id")]
        with temporary_checkpoints():
            updates, metrics = materialize_and_measure(
                updates, days=collect_days(EVENT_TIME)
            )
            existing = self._table.read(days=metrics["days"])
            all_versions = existing.unionByName(updates, allowMissingColumns=True)
            latest_versions = best(all_versions, TRIP_KEY, latest_first)
            self._table.replace(
                latest_versions, self._table.next_batch(), metrics["days"]
            )

    def read(self) -> DataFrame:
        """Return the trips, each with its `origin`: `feed` or `archive`."""
        origin_expr = "IF(msg_offset IS NULL, 'archive', 'feed') AS origin"
        return self._table.read().selectExpr(*RECORD_FIELDS, origin_expr)
