"""NumPy utilities for processing Arrow record batches inside a Spark task.

Task memory scales with the batch size and its longest text, not with the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 2 << 20
_CHUNK_BYTES = 1 << 18
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Lower the session's Arrow batch size limit, unless the user has already set it.

    Spark's default suits short rows. Both the JVM and the Python worker hold off-heap copies of
    each batch, which adds up when rows are whole documents.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)
    return spark


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of at least one row, sized so their text roughly fits in the CPU cache."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _CHUNK_BYTES
    )
    yield from (
        slice(*bounds) for bounds in pairwise([*find_run_starts(chunk_ids), len(texts)])
    )


def iter_text_chunks(
    batches: Batches, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying `iter_chunk_slices` to a text column."""
    for batch in batches:
        yield from (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch[column])
        )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start)


def make_group_finder(*columns: str) -> Callable[[pa.RecordBatch], np.ndarray]:
    return lambda batch: find_run_starts(
        *(batch[column].to_numpy() for column in columns)
    )


def rebatch_by_group(
    batches: Batches, find_group_starts: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch so no group of adjacent rows is split, yielding each batch with its group offsets."""

    def concat_with_offsets(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(parts)
        return combined, np.append(find_group_starts(combined), len(combined))

    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_start := find_group_starts(batch).max(initial=0):
            yield concat_with_offsets([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield concat_with_offsets(buffered)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions in any interval [start, stop)."""
    starts = np.clip(starts, 0, size)
    stops = np.clip(stops, 0, size)
    start_counts = np.bincount(starts, minlength=size + 1)
    stop_counts = np.bincount(np.maximum(starts, stops), minlength=size + 1)
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of words delimited by ASCII whitespace."""
    return find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that every input bit affects every output bit."""
    for multiplier in MIX_MULTIPLIERS:
        values = (values ^ (values >> 30)) * multiplier
    return values ^ (values >> 31)


def rolling(values: np.ndarray, size: int, base: int = GOLDEN_RATIO_64) -> np.ndarray:
    """Compute a polynomial rolling hash over windows of `size` values by recursive doubling."""
    if len(values) < size:
        return values[:0]
    if size == 1:
        return values
    half_hashes = rolling(values, size // 2, base)
    hashes = (
        half_hashes[: -(size // 2)] * pow(base, size // 2, 2**64)
        + half_hashes[size // 2 :]
    )
    return hashes[:-1] * base + values[size - 1 :] if size % 2 else hashes


class HashedWords:
    """Words from multiple texts, stored as parallel arrays of `text` index, `position` and hash."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join([*texts, b" " * 8]), np.uint8)
        starts, stops = find_word_spans(data)
        text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
        self.bounds = np.searchsorted(starts, text_starts)
        self.counts = np.diff(self.bounds)
        self.text, self.position = expand_group_indices(self.counts)
        self.hashes = _hash_spans(data, starts, stops)

    @classmethod
    def terms(cls, texts: list[bytes]) -> HashedWords:
        """Hash words after lowercasing A-Z and replacing ASCII punctuation with spaces."""
        return cls([text.translate(_TERM_TRANSLATION_TABLE) for text in texts])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each `size`-word n-gram that lies within one text."""
        hashes = rolling(self.hashes, size)
        starts = np.flatnonzero(self.text[: len(hashes)] == self.text[size - 1 :])
        return starts, hashes[starts]

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given an index array or a boolean mask."""
        return np.bincount(self.text[selection], minlength=len(self.counts))

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


def _hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. `data` must end with eight bytes of padding."""
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (lanes[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    lengths = stops - starts
    hashes = hash_lanes(starts, lengths)
    long_span_ids = np.flatnonzero(lengths > 8)
    group_ids, lane_indices = expand_group_indices((lengths[long_span_ids] - 1) // 8)
    span_ids = long_span_ids[group_ids]
    lane_offsets = 8 * (lane_indices + 1)
    np.add.at(
        hashes,
        span_ids,
        hash_lanes(starts[span_ids] + lane_offsets, lengths[span_ids] - lane_offsets),
    )
    return hashes
