"""DataFrame helpers for the corpus operators: deduplication, storage, sampling and broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.scratch import (
    eager_shuffle_cleanup,
    materialize_and_measure,
    new_work_folder,
)

MAX_BROADCAST_BYTES_SETTING = "spark.farelane.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_FIELD = 16


def get_quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoted to support names containing dots or backticks."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, for operators whose output identifies rows by `keys`.

    Rows with a null key cannot be identified and are dropped. Among duplicates, the row with the
    greatest `text` is kept. If there are no duplicates, only the key columns are shuffled.
    """
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    if (
        not df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .count()
    ):
        return df
    row_struct = F.struct(*get_quoted_columns(df))
    selected_row = F.max_by(row_struct, F.struct("text", F.to_json(row_struct)))
    return df.groupBy(*keys).agg(selected_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and deduplicate by `doc_id`."""
    return deduplicate_by_key(select_texts(docs), "doc_id")


def store(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a large intermediate result to shared storage, free its shuffles and read it back."""
    folder = folder or new_work_folder(df.sparkSession, "step")
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(folder.path, compression="zstd")
    return folder.read(df.schema)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `store` function whose tables are deleted when the context exits."""
    temp_folders: list[Folder] = []

    def store_temp(df: DataFrame) -> DataFrame:
        temp_folders.append(new_work_folder(df.sparkSession, "step"))
        return store(df, temp_folders[-1])

    try:
        yield store_temp
    finally:
        for folder in temp_folders:
            folder.remove()


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a DataFrame with a flat schema and check if it is small enough to broadcast."""
    variable_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    fixed_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_cols),
        fixed_bytes,
    )
    df, metrics = materialize_and_measure(df, size=F.sum(row_bytes))
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    return df, (metrics["size"] or 0) <= int(max_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark `df` for broadcast if its measured size allows, otherwise leave it to a shuffle join.

    It is checkpointed in both cases, so adaptive query execution can split skewed partitions.
    """
    df, can_broadcast = _checkpoint_and_check_size(df)
    return F.broadcast(df) if can_broadcast else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop unmatched rows before an inner join, if `keys` can be broadcast to avoid a shuffle."""
    keys, can_broadcast = _checkpoint_and_check_size(keys.distinct())
    return df.join(F.broadcast(keys), keys.columns, "semi") if can_broadcast else df


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, preserving the column order."""
    remaining = docs.join(
        broadcast_if_small(excluded.select("doc_id")), "doc_id", "anti"
    )
    return remaining.select(get_quoted_columns(docs))


def find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the lowest threshold such that at most `max_rows` rows have `count` >= threshold."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows"))
    cumulative_rows = 0
    for count, n_rows in (
        histogram.orderBy(F.desc("count")).limit(max_rows + 1).collect()
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return count + 1
    return 0


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample up to `size` rows with the lowest key hashes, sorting only about twice that many."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2**53
    candidates = df.filter(uniform_hash * df.count() < 2 * size + 50)
    return candidates.orderBy(uniform_hash).limit(size)
