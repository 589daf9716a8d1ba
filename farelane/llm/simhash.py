"""Near-duplicate detection with SimHash, using bit slicing to compare 64 fingerprints at a time.

Fingerprints are deduplicated first. If the bits are split into `radius + 1` bands, two fingerprints
within the Hamming radius match on at least one band, so they share a bucket. A bucket too large for
one task is split the same way on its remaining bits. Neither step loses any matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import (
    Batches,
    to_utf8_bytes,
    iter_chunk_slices,
    make_group_finder,
    expand_group_indices,
    rebatch_by_group,
)
from farelane.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_spanning_edges,
)
from farelane.llm.tables import (
    select_texts_with_unique_ids,
    deduplicate_by_key,
    select_texts,
    exclude_documents,
)
from farelane.scratch import materialize, materialize_and_measure

FINGERPRINT_BITS = 64
SEED = 42
MAX_BUCKET_SIZE = 4096
_ALL_LANES_MASK = np.uint64(2**FINGERPRINT_BITS - 1)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id` (its cluster's smallest id).

    Fingerprints match if at most `radius` bits differ. `max_bucket` limits the work per task and
    does not affect the result. Null and empty texts get fingerprint zero and are matched normally.
    Ids are deduplicated with `deduplicate_by_key` and other columns are ignored. Empty input
    produces empty output.
    """
    return _cluster_by_fingerprint(
        select_texts_with_unique_ids(docs), shingle_words, radius, max_bucket
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the lowest-id document of each `find_near_duplicates` cluster, with all its columns."""
    docs = deduplicate_by_key(docs, "doc_id")
    clusters = _cluster_by_fingerprint(
        select_texts(docs), shingle_words, radius, MAX_BUCKET_SIZE
    )
    return exclude_documents(docs, clusters.filter("doc_id != component_id"))


def _cluster_by_fingerprint(
    texts: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    if not 0 <= radius < FINGERPRINT_BITS or max_bucket < 2**radius:
        raise ValueError(
            "The radius must be from 0 to 63, and a bucket hold 2 ** radius at least."
        )
    fingerprints = materialize(
        texts.select("doc_id", compute_simhash("text", shingle_words).alias("bits"))
    )
    unique_fingerprints = materialize(
        fingerprints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    edges = (
        _assign_buckets(unique_fingerprints, radius, max_bucket)
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(partial(_build_bucket_edges, radius=radius), EDGE_SCHEMA)
    )
    clusters = unique_fingerprints.join(
        find_connected_components(edges), "node", "left"
    ).select("bits", F.coalesce("component", "node").alias("component_id"))
    return fingerprints.join(clusters, "bits").select(
        "doc_id", F.col("bits").alias("fingerprint"), "component_id"
    )


def compute_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    `shingle_words` is treated as a single shingle.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            hash_text(text)
            for chunk in iter_chunk_slices(texts)
            for text in to_utf8_bytes(texts[chunk])
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(text)


def _assign_buckets(
    unique_fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Replicate rows into buckets of at most `max_bucket` rows that match on the `mask` bits."""
    bucketed = _split_buckets(
        unique_fingerprints.withColumn("mask", F.lit(0).cast("long")), [0], radius
    )
    finished = []
    while True:
        oversized = (
            bucketed.groupBy("mask", "key").count().filter(F.col("count") > max_bucket)
        )
        oversized, metrics = materialize_and_measure(
            oversized, masks=F.collect_set("mask")
        )
        if not metrics["masks"]:
            return reduce(DataFrame.unionByName, finished, bucketed)
        finished.append(bucketed.join(oversized, ["mask", "key"], "anti"))
        bucketed = _split_buckets(
            bucketed.join(oversized, ["mask", "key"], "semi"), metrics["masks"], radius
        )
        bucketed = materialize(bucketed.distinct())


def _split_buckets(df: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    """Split each row's unmasked bits into `radius + 1` bands and emit one row per band."""
    entries = []
    for mask in masks:
        unmasked_bits = [
            bit for bit in (1 << np.arange(FINGERPRINT_BITS)).tolist() if not mask & bit
        ]
        band_masks = [
            mask | sum(unmasked_bits[band :: radius + 1]) for band in range(radius + 1)
        ]
        entries += [F.lit(mask).cast("long"), F.lit(band_masks).cast("array<long>")]
    exploded = df.withColumn("mask", F.explode(F.create_map(*entries)[F.col("mask")]))
    return exploded.withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))


def _build_bucket_edges(batches: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, make_group_finder("mask", "key")):
        later_idx, earlier_idx = find_close_pairs(
            batch["bits"].to_numpy().view(np.uint64), bounds, radius
        )
        nodes = batch["node"].to_numpy()
        yield build_spanning_edges(nodes[later_idx], nodes[earlier_idx])


def find_close_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return index pairs within Hamming distance `radius` in each bucket delimited by `bounds`.

    Each probe compares one fingerprint with a block of 64, one per lane. Distances are stored in
    bit-sliced counters (one word per counter bit), initialized to overflow above the radius.
    """
    planes = _to_bit_planes(fingerprints)
    query, block, active_lanes = _build_probes(bounds)
    width = max(1, radius.bit_length())
    initial_count = 2**width - 1 - radius
    counter_bits = [
        np.full(len(query), _ALL_LANES_MASK * (initial_count >> i & 1))
        for i in range(width)
    ]
    for bit in range(0, FINGERPRINT_BITS, 2):
        query_bits = fingerprints[query]
        diff_a, diff_b = (
            planes[plane][block] ^ -((query_bits >> plane) & 1)
            for plane in (bit, bit + 1)
        )
        # Use a carry-save adder to process two bit planes at once.
        half_sum = diff_a ^ diff_b
        counter_bits[0], carry = counter_bits[0] ^ half_sum, (diff_a & diff_b) | (
            counter_bits[0] & half_sum
        )
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        active_lanes &= ~carry
        # Prune a block once all its lanes exceed the radius.
        active_probes = np.flatnonzero(active_lanes)
        query, block, active_lanes, *counter_bits = (
            column[active_probes]
            for column in (query, block, active_lanes, *counter_bits)
        )
    lanes = np.unpackbits(active_lanes.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    probe, lane = np.nonzero(lanes)
    return query[probe], block[probe] * FINGERPRINT_BITS + lane


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: word [b, k] holds bit b of the k-th block of 64."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _build_probes(bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pair each row with every block holding earlier rows of its bucket, plus their lane mask."""
    bucket, bucket_offset = expand_group_indices(np.diff(bounds))
    rows = np.flatnonzero(bucket_offset)
    bucket_start = bounds[bucket[rows]]
    row_idx, block_offset = expand_group_indices(
        (rows - 1) // FINGERPRINT_BITS - bucket_start // FINGERPRINT_BITS + 1
    )
    query = rows[row_idx]
    block = bucket_start[row_idx] // FINGERPRINT_BITS + block_offset
    lane_start = np.maximum(bucket_start[row_idx] - block * FINGERPRINT_BITS, 0).astype(
        np.uint64
    )
    lane_stop = np.minimum(query - block * FINGERPRINT_BITS, FINGERPRINT_BITS).astype(
        np.uint64
    )
    return (
        query,
        block,
        (_ALL_LANES_MASK << lane_start)
        & (_ALL_LANES_MASK >> (FINGERPRINT_BITS - lane_stop)),
    )
