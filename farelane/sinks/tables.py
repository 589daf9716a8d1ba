"""Tables written incrementally as `[utc_day=<day>/]batch=<n>` folders.

Each batch reads the table as it was `before` that batch, and existing folders are never
overwritten. Writes are therefore idempotent: retrying a complete or partial batch neither loses nor
duplicates rows. Partitioning with `by_day` lets a batch read and write only the affected days;
`PeriodTable` does the same for shorter periods.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.files import Folder
from farelane.functions.times import floor_time, to_micros
from farelane.sinks.runs import draft_in
from farelane.sources.tables import create_empty_df, stream_folder

Days = Collection[str] | None

FOLDERS_PER_MERGE = 16
REMOVED = "removed"

_DAY_COLUMN = "utc_day"
# Above this many days, one directory listing is cheaper than a lookup per partition.
_MAX_LOOKUPS = 4
_TEXT_SCHEMA = "value string"


def collect_days(
    time: str, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
) -> Column:
    """Aggregate the distinct days overlapping `[time - before, time + after]` across all rows."""
    date_range = F.sequence(
        F.to_date(F.col(time) - before), F.to_date(F.col(time) + after)
    )
    return F.array_distinct(F.flatten(F.collect_set(date_range))).cast("array<string>")


def collect_periods(
    time: str, length: timedelta, before: timedelta, after: timedelta
) -> Column:
    """Aggregate the distinct `PeriodTable` periods, as `collect_days` does for days."""
    first = _period_start_micros(F.col(time) - before, length)
    last = _period_start_micros(F.col(time) + after, length)
    period_range = F.sequence(first, last, F.lit(to_micros(length)))
    return F.array_distinct(F.flatten(F.collect_set(period_range))).cast(
        "array<string>"
    )


def _period_start_micros(time: str | Column, length: timedelta) -> Column:
    return F.unix_micros(floor_time(time, length))


def is_in_days(time: str, days: Collection[str]) -> Column:
    return F.to_date(time).cast("string").isin(*days)


def is_in_periods(time: str, length: timedelta, periods: Collection[str]) -> Column:
    """Check whether `time` falls in one of the `periods` returned by `collect_periods`.

    The predicate is built as a SQL string so the list reaches the JVM in one call.
    """
    period_start_sql = (
        f"unix_micros({time}) - pmod(unix_micros({time}), {to_micros(length)})"
    )
    return (
        F.expr(f"{period_start_sql} IN ({', '.join(periods)})")
        if periods
        else F.lit(False)
    )


def _list_batch_ids(parent: Folder, before: int | None = None) -> list[int]:
    batch_ids = sorted(map(int, parent.children("batch=")))
    return [batch_id for batch_id in batch_ids if before is None or batch_id < before]


def _list_batch_folders(parent: Folder, before: int | None) -> list[Folder]:
    return [
        parent / f"batch={batch_id}" for batch_id in _list_batch_ids(parent, before)
    ]


class _BatchCommitter:
    """Commits staged output as batch folders and tracks the folders it has committed."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._made: dict[str, list[Folder]] = {}

    def _supersede(self, staging_folder: Folder, parent: Folder, batch_id: int) -> None:
        """Commit a newer version, retaining the previous one for readers and batch retries."""
        if max(_list_batch_ids(parent), default=-1) >= batch_id:
            return
        committed_folders = self._made.setdefault(parent.path, [])
        staging_folder.move_to(parent / f"batch={batch_id}")
        committed_folders.append(parent / f"batch={batch_id}")
        if len(committed_folders) > 2:
            committed_folders.pop(0).remove()


class _Table(_BatchCommitter):
    format = "parquet"
    _part = _DAY_COLUMN

    def __init__(
        self, folder: Folder, schema: str | StructType, by_day: str | None = None
    ):
        super().__init__(folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by_day = by_day

    def _parents(self, days: Days) -> list[Folder]:
        if not self.by_day:
            return [self.folder]
        if days is not None and len(days) <= _MAX_LOOKUPS:
            return [self.folder / f"{self._part}={day}" for day in days]
        partitions = self.folder.children(f"{self._part}=")
        return [
            parent for day, parent in partitions.items() if days is None or day in days
        ]

    def _load(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_empty_df(spark, self.schema)
        return spark.read.load(
            [folder.path for folder in folders], self.format, self.schema
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        output_df = df.to(self.schema)
        return (
            output_df.withColumn(_DAY_COLUMN, F.to_date(self.by_day))
            if self.by_day
            else output_df
        )

    def _draft(
        self, df: DataFrame, staging_folder: Folder, days: Days
    ) -> list[tuple[Folder, Folder]]:
        """Write `df` to the staging folder and return (staged folder, target parent) pairs."""
        if not self.by_day:
            self._arrange(df).write.save(staging_folder.path, self.format)
            return [(staging_folder, self.folder)]
        self._arrange(df).write.save(
            staging_folder.path, self.format, partitionBy=self._part
        )
        staged_partitions = staging_folder.children(f"{self._part}=")
        if days is not None and (unexpected_days := set(staged_partitions) - set(days)):
            raise ValueError(
                f"Rows on {sorted(unexpected_days)} would replace days that were not named."
            )
        for day in set(days or ()) - set(staged_partitions):
            staged_partitions[day] = staging_folder / f"{self._part}={day}"
            staged_partitions[day].create()
        return [
            (partition, self.folder / f"{self._part}={day}")
            for day, partition in staged_partitions.items()
        ]


class _Segment(NamedTuple):
    """A range of consecutive batches stored in one folder and compacted `merges` times."""

    first: int
    last: int
    merges: int

    def under(self, parent: Folder) -> Folder:
        compacted_path = "_merged/batches={}-{}-{}".format(*self)
        return parent / (compacted_path if self.merges else f"batch={self.first}")


def _list_segments(parent: Folder, before: int) -> list[_Segment]:
    """Return the fewest segments that cover all batch IDs below `before`, in batch order."""
    names = (parent / "_merged").children("batches=")
    candidates = [_Segment(*map(int, name.split("-"))) for name in names]
    candidates += [
        _Segment(batch_id, batch_id, 0) for batch_id in _list_batch_ids(parent)
    ]
    selected: list[_Segment] = []
    for segment in sorted(
        candidates, key=lambda segment: (segment.first, -segment.last)
    ):
        if segment.last < before and (
            not selected or segment.first > selected[-1].last
        ):
            selected.append(segment)
    return selected


class AppendTable(_Table):
    """An append-only table, read as the union of all its batch folders."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows as stored."""
        return self._load(self.add(df, batch_id))

    def add(self, df: DataFrame, batch_id: int) -> list[Folder]:
        """Append a batch and return its output folders."""
        with draft_in(self.folder) as staging_folder:
            staged_partitions = self._draft(df, staging_folder, None)
            targets = [parent / f"batch={batch_id}" for _, parent in staged_partitions]
            for (partition, _), target in zip(staged_partitions, targets):
                if not target.exists():
                    partition.move_to(target)
        return targets

    def read(self, before: int | None = None, days: Days = None) -> DataFrame:
        parents = self._parents(days)
        return self._load(
            [
                folder
                for parent in parents
                for folder in _list_batch_folders(parent, before)
            ]
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches. The table must be unpartitioned."""
        return self._load([self.folder / f"batch={batch_id}" for batch_id in batch_ids])

    def filled(self, before: int, days: Days) -> list[str]:
        """Return the `days` that have rows from earlier batches, without opening any files."""
        parents = (
            parent for parent in self._parents(days) if _list_segments(parent, before)
        )
        return [parent.path.rpartition("=")[2] for parent in parents]

    def look_back(self, before: int, days: Days = None) -> DataFrame:
        """Read earlier batches with compaction, for a writer that queries its table in every batch.

        Every `FOLDERS_PER_MERGE` batch folders are compacted into a copy hidden from other readers,
        and those copies are compacted in turn at the same threshold. Both read and write
        amplification grow only logarithmically with the number of batches.
        """
        folders = []
        for parent in filter(Folder.exists, self._parents(days)):
            segments = _list_segments(parent, before)
            while True:
                same_level = [
                    segment
                    for segment in segments
                    if segment.merges == segments[-1].merges
                ]
                if len(same_level) < FOLDERS_PER_MERGE:
                    break
                segments[-len(same_level) :] = [
                    self._merge(parent, same_level, same_level == segments)
                ]
            folders += [segment.under(parent) for segment in segments]
        return self._load(folders)

    def _merge(
        self, parent: Folder, segments: list[_Segment], from_start: bool
    ) -> _Segment:
        compacted_segment = _Segment(
            segments[0].first, segments[-1].last, segments[0].merges + 1
        )
        compacted_df = self._condense(
            self._load([segment.under(parent) for segment in segments]), from_start
        )
        with draft_in(self.folder) as staging_folder:
            compacted_df.hint("rebalance").write.parquet(staging_folder.path)
            staging_folder.move_to(compacted_segment.under(parent))
        return compacted_segment

    def _condense(self, df: DataFrame, from_start: bool) -> DataFrame:
        """Return the rows to retain when compacting consecutive batches.

        `from_start` indicates that the range begins with the first batch.
        """
        return df

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of appended rows for downstream jobs."""
        self.folder.create()
        return stream_folder(self.folder.spark, self.folder.path, self.schema)


class LabelledLog(AppendTable):
    """An append-only table with a `label` column that identifies the report."""

    def __init__(self, folder: Folder, label: str, schema: str):
        super().__init__(folder, f"label string, {schema}")
        self.label = label

    def entries(self) -> DataFrame:
        return self.read().drop("label")


class PeriodTable(AppendTable):
    """An append-only table partitioned by periods of the given `length` instead of by day."""

    _part = "period"

    def __init__(self, folder: Folder, schema: str, time: str, length: timedelta):
        super().__init__(folder, schema, time)
        self.length = length

    def _arrange(self, df: DataFrame) -> DataFrame:
        output_df = df.to(self.schema).withColumn(
            self._part, _period_start_micros(self.by_day, self.length)
        )
        return output_df.hint("rebalance", self._part)


class ChangeLog(AppendTable):
    """A merge-on-read table: batches append only changes, and readers take the latest per key."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        by_day: str | None = None,
    ):
        super().__init__(
            folder, f"{schema}, {REMOVED} boolean, changed_in bigint", by_day
        )
        self.keys = list(keys)

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append changes, which must be unique per key. A row with `REMOVED` true is a tombstone."""
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        self.add(changes_df.withColumn("changed_in", F.lit(batch_id)), batch_id)

    def latest(self) -> DataFrame:
        return self._current(self.read())

    def look_up(
        self, lookup_df: DataFrame, before: int, days: Days = None
    ) -> DataFrame:
        """Return the latest rows matching `lookup_df`, for use by the table's writer.

        The semi join runs before deduplication so that only matching rows are shuffled.
        """
        return self._current(
            self.look_back(before, days).join(lookup_df, lookup_df.columns, "semi")
        )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        return self._condense(changes_df, from_start=True).drop(REMOVED, "changed_in")

    def _condense(self, df: DataFrame, from_start: bool) -> DataFrame:
        value_cols = (name for name in self.schema.names if name not in self.keys)
        latest_exprs = (F.max_by(name, "changed_in").alias(name) for name in value_cols)
        df = df.groupBy(*self.keys).agg(*latest_exprs).select(self.schema.names)
        return df.filter(~F.col(REMOVED)) if from_start else df


class UpsertTable(_Table):
    """A copy-on-write table, read from the latest batch folder of each day partition."""

    def read(self, before: int | None = None, days: Days = None) -> DataFrame:
        versions = (
            _list_batch_folders(parent, before) for parent in self._parents(days)
        )
        return self._load([folders[-1] for folders in versions if folders])

    def replace(self, df: DataFrame, batch_id: int, days: Days = None) -> DataFrame:
        """Overwrite the `days` partitions (by default, those in `df`) and return the stored rows."""
        with draft_in(self.folder) as staging_folder:
            for partition, parent in self._draft(df, staging_folder, days):
                self._supersede(partition, parent, batch_id)
        return self.read(batch_id + 1, days)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        agg_func: Callable[[str], Column],
        batch_id: int,
        days: Days = None,
    ) -> DataFrame:
        """Upsert `df` on `keys`, combining the non-key columns of matching rows with `agg_func`."""
        agg_exprs = (
            agg_func(name).alias(name) for name in self.schema.names if name not in keys
        )
        combined_df = self.read(batch_id, days).union(df.to(self.schema))
        return self.replace(combined_df.groupBy(*keys).agg(*agg_exprs), batch_id, days)

    def next_batch(self) -> int:
        """Return the ID after the highest committed batch ID, for non-streaming writers."""
        return (
            max(
                (n for parent in self._parents(None) for n in _list_batch_ids(parent)),
                default=-1,
            )
            + 1
        )


class TextLog(AppendTable):
    """An append-only text report, written from a `value` column."""

    format = "text"

    def __init__(self, folder: Folder):
        super().__init__(folder, _TEXT_SCHEMA)


class TextReport(UpsertTable):
    """A text report with a few lines per window and one file per day, rewritten for late trips.

    The input must have `window_start`, `position` and `value` columns.
    """

    format = "text"

    def __init__(self, folder: Folder):
        super().__init__(folder, _TEXT_SCHEMA, by_day="window_start")

    def _arrange(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.withColumn(_DAY_COLUMN, F.to_date(self.by_day)).repartition(
            _DAY_COLUMN
        )
        return partitioned_df.sortWithinPartitions(
            _DAY_COLUMN, self.by_day, "position"
        ).select("value", _DAY_COLUMN)


class BatchMetadataStore(_BatchCommitter):
    """Persists a small amount of JSON metadata between batches."""

    def read(self, before: int | None = None) -> dict[str, Any]:
        versions = _list_batch_folders(self.folder, before)
        return json.loads(versions[-1].read_text("bookmark.json")) if versions else {}

    def write(self, metadata: dict[str, Any], batch_id: int) -> None:
        with draft_in(self.folder) as staging_folder:
            staging_folder.write_text("bookmark.json", json.dumps(metadata))
            self._supersede(staging_folder, self.folder, batch_id)
