"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Documents are split into blocks of half a window, so any repeated window contains a full block of
its source document. An index stores the first occurrence of each distinct block. Every rolling
window of block length probes it, and matches are extended word by word to maximal exact repeats.

Extending against every occurrence of a common block would take quadratic time, so only the first is
used. If a block occurs more than once, the unconfirmed windows around it are compared by digest.
Words and blocks are compared by 64-bit hashes, and these candidate windows by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.batches import (
    MIX_MULTIPLIERS,
    Batches,
    HashedWords,
    to_utf8_bytes,
    interval_mask,
    rolling,
    iter_text_chunks,
    find_word_spans,
)
from farelane.llm.tables import (
    select_texts_with_unique_ids,
    prefilter_by_keys,
    store,
    temporary_tables,
)
from farelane.scratch import materialize

_BLOCK_SCHEMA = "block long, doc_id long, position int"
_FLANK_SCHEMA = "source_id long, flank int, words binary"
_MATCH_SCHEMA = "doc_id long, start int, stop int, high long, low long"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, passes: int = 2
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each document.

    Returns `doc_id`, `n_words`, `n_removed` and the cleaned `text`. Whitespace is preserved unless
    it follows a removed word. A null text has no words and is returned as an empty string.
    """
    texts = select_texts_with_unique_ids(docs)
    spans = _spans(texts, window, passes)
    spans = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def find_repeated_spans(
    docs: DataFrame, window: int = 50, passes: int = 2
) -> DataFrame:
    """Return the maximal word ranges [`start`, `stop`) covered by repeated windows, per `doc_id`.

    A window is repeated if the same word sequence occurs in a document with a smaller id. Repeats
    within one document do not count, and a text shorter than a window has none. Ids are
    deduplicated with `deduplicate_by_key` and other columns are ignored. Empty input produces
    empty output.

    The probes are larger than the text, so they are shuffled in `passes` sequential shards. More
    passes use less disk and take longer, without affecting the result.
    """
    return _spans(select_texts_with_unique_ids(docs), window, passes)


def _spans(texts: DataFrame, window: int, passes: int) -> DataFrame:
    block = (window + 1) // 2
    with temporary_tables() as store_temp:
        index = store_temp(_build_block_index(texts, block))
        shards = [
            store_temp(_find_block_matches(texts, index, block, shard, passes))
            for shard in range(passes)
        ]
        runs = store_temp(
            _merge_consecutive_matches(reduce(DataFrame.union, shards), block)
        )
        flanks = store_temp(_fetch_flanking_blocks(texts, runs, block))
        matches = store_temp(
            prefilter_by_keys(texts, runs.select("doc_id"))
            .join(_collect_per_document(runs, "runs"), "doc_id")
            .join(_collect_per_document(flanks, "flanks"), "doc_id", "left")
            .mapInArrow(
                partial(_extend_matches, block=block, window=window), _MATCH_SCHEMA
            )
        )
        return store(_merge_spans(_confirm_matches(matches)))


def _build_block_index(texts: DataFrame, block: int) -> DataFrame:
    """Return each distinct block's first occurrence and whether it occurs more than once."""
    blocks = _select_windows(texts, block, lambda _, position: position % block == 0)
    location = F.struct(
        F.col("doc_id").alias("source_id"), F.col("position").alias("origin")
    )
    aggregates = F.min(location).alias("earliest"), (F.count("*") > 1).alias("common")
    return (
        blocks.groupBy("block").agg(*aggregates).select("block", "earliest.*", "common")
    )


def _find_block_matches(
    texts: DataFrame, index: DataFrame, block: int, shard: int, n_shards: int
) -> DataFrame:
    """Find the rolling windows in one hash shard that match an earlier block."""
    probes = _select_windows(texts, block, lambda hashes, _: hashes % n_shards == shard)
    return (
        probes.join(index.filter(F.pmod("block", F.lit(n_shards)) == shard), "block")
        .filter(
            "source_id < doc_id OR (common AND source_id = doc_id AND origin < position)"
        )
        .selectExpr(
            "doc_id", "position", "source_id", "origin - position AS shift", "common"
        )
    )


def _select_windows(
    texts: DataFrame, size: int, predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Return the windows of `size` words whose hashes and positions satisfy `predicate`."""

    def hash_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            words = HashedWords(to_utf8_bytes(batch["text"]))
            starts, hashes = words.windows(size)
            hashes = hashes.view(np.int64)
            selected = np.flatnonzero(predicate(hashes, words.position[starts]))
            doc_id = batch["doc_id"].take(words.text[starts[selected]])
            position = words.position[starts[selected]].astype(np.int32)
            yield pa.record_batch(
                {"block": hashes[selected], "doc_id": doc_id, "position": position}
            )

    return texts.mapInArrow(hash_windows, _BLOCK_SCHEMA)


def _merge_consecutive_matches(matches: DataFrame, block: int) -> DataFrame:
    """Merge matches on consecutive source blocks into runs, so only the ends need extending."""
    window_spec = Window.partitionBy("doc_id").orderBy("source_id", "shift", "position")
    run_id = F.col("position") - block * F.row_number().over(window_spec).cast("long")
    return (
        matches.withColumn("run", run_id)
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + block).alias("stop"),
            F.max("common").alias("common"),
        )
        .drop("run")
    )


def _fetch_flanking_blocks(texts: DataFrame, runs: DataFrame, block: int) -> DataFrame:
    """Fetch the word hashes of the source blocks just before and after each document's runs."""
    flank_starts = F.array(
        F.col("start") + F.col("shift") - block, F.col("stop") + F.col("shift")
    )
    flank_keys = runs.filter("source_id < doc_id").withColumn(
        "flank", F.explode(flank_starts)
    )
    flank_keys = flank_keys.filter("flank >= 0").select("doc_id", "source_id", "flank")
    flank_keys = materialize(flank_keys.distinct())
    sources = flank_keys.selectExpr("source_id AS doc_id", "flank")
    flanks_by_source = sources.groupBy("doc_id").agg(
        F.collect_set("flank").alias("flanks")
    )

    def extract_flanks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            words = HashedWords(to_utf8_bytes(batch["text"]))
            flank = batch["flanks"].flatten()
            text_idx = np.repeat(np.arange(len(batch)), batch["flanks"].value_lengths())
            word_idx = (words.bounds[text_idx] + flank.to_numpy())[:, None] + np.arange(
                block
            )
            hashes = words.hashes.take(word_idx, mode="clip") * (
                word_idx < words.bounds[text_idx + 1, None]
            )
            packed = pa.array(map(bytes, hashes), pa.binary())
            source_id = batch["doc_id"].take(text_idx)
            yield pa.record_batch(
                {"source_id": source_id, "flank": flank, "words": packed}
            )

    source_texts = prefilter_by_keys(texts, sources.select("doc_id")).join(
        flanks_by_source, "doc_id"
    )
    return flank_keys.join(
        source_texts.mapInArrow(extract_flanks, _FLANK_SCHEMA), ["source_id", "flank"]
    )


def _collect_per_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's rows into an array. Its length is at most twice the word count."""
    fields = F.struct(*(column for column in df.columns if column != "doc_id"))
    return df.groupBy("doc_id").agg(F.collect_list(fields).alias(output_col))


def _extend_matches(
    batches: Batches, block: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Extend each document's runs, yielding confirmed repeats and digests of candidate windows."""
    for batch in iter_text_chunks(batches):
        words = HashedWords(to_utf8_bytes(batch["text"]))
        is_repeated, is_candidate = np.zeros((2, len(words.hashes)), bool)
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            doc_slice = slice(*words.bounds[row : row + 2])
            n_words = words.counts[row]
            runs = _struct_to_arrays(batch["runs"][row].values)
            start, stop = _extend_run_bounds(
                words.of_text(row), runs, batch["flanks"][row].values, block
            )
            is_earlier = runs["source_id"] < doc_id
            is_common = runs["common"]
            is_repeated[doc_slice] = interval_mask(
                start[is_earlier], stop[is_earlier] - window + 1, n_words
            )
            candidate_bounds = (
                runs["start"][is_common] + block - window,
                runs["stop"][is_common] - block + 1,
            )
            is_candidate[doc_slice] = interval_mask(
                candidate_bounds[0],
                np.minimum(candidate_bounds[1], n_words - window + 1),
                n_words,
            )
        yield from _build_match_batches(
            batch["doc_id"], words, is_repeated, is_candidate & ~is_repeated, window
        )


def _struct_to_arrays(structs: pa.StructArray) -> dict[str, np.ndarray]:
    columns = (column.to_numpy(zero_copy_only=False) for column in structs.flatten())
    return dict(zip(structs.type.names, columns))


def _extend_run_bounds(
    hashes: np.ndarray,
    runs: dict[str, np.ndarray],
    flanks: pa.StructArray | None,
    block: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each run's start and stop outwards while the words match the source document."""
    if flanks is None:
        return runs["start"], runs["stop"]
    flanks = _struct_to_arrays(flanks)
    row_by_key = {
        key: row for row, key in enumerate(zip(flanks["source_id"], flanks["flank"]))
    }
    # Pad sources with zeros and the document with ones so out-of-range positions never match.
    sources = np.frombuffer(b"".join([*flanks["words"], bytes(8 * block)]), np.uint64)
    padded = np.pad(hashes, block, constant_values=1)

    def compare_flanks(starts: np.ndarray) -> np.ndarray:
        keys = zip(runs["source_id"].tolist(), (starts + runs["shift"]).tolist())
        source_blocks = sources.reshape(-1, block)[
            [row_by_key.get(key, -1) for key in keys]
        ]
        return source_blocks == padded[starts[:, None] + block + np.arange(block)]

    left_matches = np.logical_and.accumulate(
        compare_flanks(runs["start"] - block)[:, ::-1], axis=1
    )
    right_matches = np.logical_and.accumulate(compare_flanks(runs["stop"]), axis=1)
    return runs["start"] - left_matches.sum(axis=1), runs["stop"] + right_matches.sum(
        axis=1
    )


def _build_match_batches(
    doc_ids: pa.Array,
    words: HashedWords,
    is_repeated: np.ndarray,
    is_candidate: np.ndarray,
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Emit a row per confirmed run and per candidate window. Masks flag a window's first word."""

    def build_batch(first: np.ndarray, last: np.ndarray, high, low) -> pa.RecordBatch:
        start = words.position[first]
        stop = words.position[last] + window
        span = {"start": start.astype(np.int32), "stop": stop.astype(np.int32)}
        doc_id = doc_ids.take(words.text[first])
        return pa.record_batch({"doc_id": doc_id, **span, "high": high, "low": low})

    continues_run = is_repeated & np.roll(is_repeated, 1) & (words.position > 0)
    first = np.flatnonzero(is_repeated & ~continues_run)
    null_digest = pa.nulls(len(first), pa.int64())
    yield build_batch(
        first,
        np.flatnonzero(is_repeated & ~np.roll(continues_run, -1)),
        null_digest,
        null_digest,
    )
    first = np.flatnonzero(is_candidate)
    digest = (
        rolling(words.hashes, window, base)[first].view(np.int64)
        for base in MIX_MULTIPLIERS
    )
    yield build_batch(first, first, *digest)


def _confirm_matches(matches: DataFrame) -> DataFrame:
    """Return the confirmed spans plus candidate windows that also occur in an earlier document."""
    candidates = matches.filter("high IS NOT NULL")
    doc_id_ranges = candidates.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = candidates.join(
        materialize(doc_id_ranges.filter("first_id < last_id")), ["high", "low"]
    )
    span_cols = "doc_id", "start", "stop"
    confirmed = matches.filter("high IS NULL").select(*span_cols)
    return confirmed.union(duplicates.filter("doc_id > first_id").select(*span_cols))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "stop")

    def accumulate(aggregate: Column, frame_end: int) -> Column:
        return aggregate.over(
            window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return (
        spans.withColumn("apart", F.col("start") > accumulate(F.max("stop"), -1))
        .withColumn("span", accumulate(F.count_if("apart"), 0))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("span")
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        n_words, n_removed, cleaned_texts = [], [], []
        for text, spans in zip(
            to_utf8_bytes(batch["text"]), batch["spans"].to_pylist()
        ):
            spans = sorted((span["start"], span["stop"]) for span in spans or [])
            starts = np.append(
                find_word_spans(np.frombuffer(text, np.uint8))[0], len(text)
            )
            offsets = [
                0,
                *(starts[bound] for span in spans for bound in span),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(text[a:b] for a, b in zip(offsets[::2], offsets[1::2]))
            )
            n_words.append(len(starts) - 1)
            n_removed.append(sum(stop - start for start, stop in spans))
        counts = {"n_words": n_words, "n_removed": n_removed}
        text = pa.array(cleaned_texts, pa.binary()).view(pa.string())
        yield pa.record_batch({"doc_id": batch["doc_id"], **counts, "text": text})
