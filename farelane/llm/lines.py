"""Fuzzy line deduplication across a corpus using MinHash LSH.

Exact duplicates are removed first. Distinct lines whose signatures match on a band share a bucket,
and are linked if the Jaccard similarity of their character shingles meets the threshold. Only the
first line of each connected component is kept.

To avoid skew, large buckets are split into blocks and verified across tasks, which is enough to
connect true near-duplicates. Only the lines still outside a bucket's largest component are then
compared with the rest of that bucket.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    to_utf8_bytes,
    sizes_to_offsets,
    mix64,
    rolling,
    find_run_starts,
    make_group_finder,
    iter_text_chunks,
    rebatch_by_group,
)
from farelane.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_spanning_edges,
)
from farelane.llm.tables import (
    get_quoted_columns,
    select_texts_with_unique_ids,
    prefilter_by_keys,
    deduplicate_by_key,
    store,
    temporary_tables,
    select_texts,
)
from farelane.scratch import materialize
from farelane.session import shuffle_partitions

_LINE_KEYS = ["doc_id", "line_no"]
_SIGNATURE_SCHEMA = "digest binary, doc_id long, line_no int, bands binary"
_MEMBER_DTYPE = np.dtype(
    [("bucket", "<i8"), ("doc_id", "<i8"), ("line_no", "<i4"), ("shared", "?")]
)
_MEMBERS_PER_BATCH = 1 << 19
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    With the defaults, lines at the threshold share a bucket with probability 0.998. `block_lines`
    limits the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    band_rows: int = 5
    block_lines: int = 512


def dedup_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from `text` (see `find_canonical_lines`), preserving other columns.

    Blank lines are kept. A document whose lines are all removed is kept with empty text, and null
    text stays null. Rows are deduplicated on `doc_id` with `deduplicate_by_key`. Empty input
    produces empty output.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    canonical_lines = _select_canonical_lines(select_texts(docs), matching)
    canonical_by_doc = canonical_lines.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("kept")
    )
    doc_structs = docs.select("doc_id", F.struct(get_quoted_columns(docs)).alias("doc"))
    joined = doc_structs.join(canonical_by_doc, "doc_id", "left").withColumn(
        "lines", F.split("doc.text", "\n")
    )
    blank_line_nos = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~_has_word(line), i))
    )
    line_nos = F.sort_array(F.concat(blank_line_nos, F.coalesce("kept", F.array())))
    text = F.array_join(F.transform(line_nos, lambda i: F.col("lines")[i]), "\n")
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def find_canonical_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the `doc_id` and zero-based `line_no` of the first line in each duplicate cluster.

    Text is split on line feeds and blank lines are ignored. Duplicates within a single document
    also count. A line shorter than a shingle matches only its exact duplicates.
    """
    return _select_canonical_lines(select_texts_with_unique_ids(docs), matching)


def _select_canonical_lines(texts: DataFrame, matching: LineDedupConfig) -> DataFrame:
    with temporary_tables() as store_temp:
        distinct_lines = store_temp(
            texts.mapInArrow(
                partial(_compute_signatures, matching=matching), _SIGNATURE_SCHEMA
            )
            .groupBy("digest")
            .agg(F.min(F.struct(*_LINE_KEYS, "bands")).alias("first"))
            .select("first.*")
        )
        members = store_temp(_find_bucket_members(distinct_lines, matching.bands))
        blocks = _collect_candidate_blocks(
            store_temp(_assign_blocks(members, matching.block_lines))
        )
        candidates = store_temp(_lookup_lines(texts, blocks.select(F.inline("places"))))
        components = _cluster_duplicates(blocks, candidates, matching)
        clustered_lines = components.join(
            candidates.select("node", F.struct(*_LINE_KEYS).alias("place")), "node"
        )
        representatives = (
            clustered_lines.groupBy("component")
            .agg(F.min("place").alias("place"))
            .select("place.*")
        )
        return store(
            distinct_lines.select(*_LINE_KEYS)
            .join(clustered_lines.select("place.*"), _LINE_KEYS, "anti")
            .union(representatives)
        )


def _has_word(line: Column) -> Column:
    # Trim only the left side; trimming the right too would scan every character of the line.
    return F.ltrim(line, F.lit(string.whitespace)) != ""


def _find_bucket_members(signatures: DataFrame, bands: int) -> DataFrame:
    """Return the members of each `bucket` that contains more than one line.

    Nearly all buckets are singletons, so members are packed many to a row for the shuffle. Buckets
    are partitioned into shards small enough to sort as in-memory arrays.
    """
    min_shards = math.ceil(signatures.count() * bands / _MEMBERS_PER_BATCH)
    shards = max(min_shards, shuffle_partitions(signatures.sparkSession))
    return (
        signatures.mapInArrow(
            partial(_pack_bucket_members, bands=bands, shards=shards),
            "shard long, members binary",
        )
        .repartition(shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_unpack_shared_buckets, "bucket long, doc_id long, line_no int")
    )


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add a `block` column that splits each bucket into blocks of at most `block_size` lines."""
    # Use range rather than hash partitioning to spread large buckets across tasks.
    return (
        members.repartitionByRange("bucket", *_LINE_KEYS)
        .sortWithinPartitions("bucket", *_LINE_KEYS)
        .withColumn("block", F.expr(f"monotonically_increasing_id() DIV {block_size}"))
    )


def _collect_candidate_blocks(members: DataFrame) -> DataFrame:
    """Collect each block's line keys into `places`, along with the first line of its bucket."""
    line_keys = F.collect_list(F.struct(*_LINE_KEYS)).alias("places")
    blocks = materialize(members.groupBy("bucket", "block").agg(line_keys))
    buckets = blocks.groupBy("bucket").agg(
        (F.count("*") > 1).alias("divided"), F.min(F.array_min("places")).alias("first")
    )
    candidate_keys = F.sort_array(F.array_union("places", F.array("first"))).alias(
        "places"
    )
    joined = blocks.join(materialize(buckets), "bucket")
    return materialize(joined.select("bucket", "divided", candidate_keys))


def _lookup_lines(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the `text` for each distinct line key and assign it a unique `node` id."""
    line_nos_by_doc = materialize(
        line_keys.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))
    )
    return (
        prefilter_by_keys(texts, line_nos_by_doc.select("doc_id"))
        .join(line_nos_by_doc, "doc_id")
        .withColumn("lines", F.split("text", "\n"))
        .selectExpr(
            "doc_id",
            "inline(transform(numbers, n -> (n AS line_no, lines[n] AS text)))",
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _cluster_duplicates(
    blocks: DataFrame, candidates: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Return the `component` of each `node` that has a verified near-duplicate."""

    def find_tile_edges(members: DataFrame, join_keys: list[str]) -> DataFrame:
        texts = members.join(candidates, join_keys).select("tile", "node", "text")
        tiles = texts.repartition("tile").sortWithinPartitions("tile")
        return tiles.mapInArrow(
            partial(_verify_candidates, matching=matching), EDGE_SCHEMA
        )

    distinct_blocks = blocks.select("places").distinct()
    members = distinct_blocks.select(
        F.xxhash64("places").alias("tile"), F.inline("places")
    )
    components = find_connected_components(find_tile_edges(members, _LINE_KEYS))

    split_bucket_members = (
        blocks.filter("divided")
        .select("bucket", F.inline("places"))
        .distinct()
        .join(
            candidates.select("node", *_LINE_KEYS).join(components, "node", "left"),
            _LINE_KEYS,
        )
        .select("bucket", "node", F.coalesce("component", "node").alias("component"))
    )
    edges = find_tile_edges(
        _build_unmatched_tiles(materialize(split_bucket_members), matching.block_lines),
        ["node"],
    )
    return find_connected_components(edges.union(components))


def _build_unmatched_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each line outside its bucket's largest component with the whole bucket."""
    tile_grids = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / block_size).alias("rows"),
            F.ceil(F.sum("count") / block_size).alias("columns"),
        )
    )
    members = members.join(materialize(tile_grids.filter("rows > 0")), "bucket")

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        hash_index = F.pmod(F.xxhash64("node"), hash_axis).alias(hash_axis)
        replica_index = F.explode(
            F.sequence(F.lit(0), F.col(replicate_axis) - 1)
        ).alias(replicate_axis)
        replicated = df.select("bucket", "node", hash_index, replica_index)
        return replicated.select(
            F.xxhash64("bucket", "rows", "columns").alias("tile"), "node"
        )

    unmatched = assign_tiles(members.filter("component != largest"), "rows", "columns")
    return unmatched.union(assign_tiles(members, "columns", "rows"))


def _hash_shingles(
    lines: list[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit character shingle hashes, which may repeat, and each line's offsets into them."""
    padded = [line.decode(errors="replace").ljust(shingle_size, "\n") for line in lines]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(np.array([len(line) for line in padded]))
    hashes = rolling(code_points * np.uint64(GOLDEN_RATIO_64), shingle_size)
    # Overwrite windows that cross a line boundary with the first shingle of the line they start in.
    hashes[offsets[1:-1, None] - np.arange(1, shingle_size)] = hashes[
        offsets[:-2], None
    ]
    return hashes, np.minimum(offsets, len(hashes))


def compute_band_keys(lines: list[bytes], matching: LineDedupConfig) -> np.ndarray:
    """Return one hash per band of each line's MinHash signature."""
    hashes, offsets = _hash_shingles(lines, matching.shingle_chars)
    hashes = hashes.view("<u4")[1::2].copy()
    hashes ^= hashes >> 15
    multipliers = (
        mix64(np.arange(1, matching.bands * matching.band_rows + 1, dtype=np.uint64))
        | 1
    )
    permuted = np.empty_like(hashes)
    signature = [
        np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), offsets[:-1])
        for multiplier in multipliers.astype(np.uint32)
    ]
    row_hashes = mix64(np.transpose(signature) + multipliers)
    return (
        row_hashes.reshape(len(lines), matching.bands, matching.band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


def _compute_signatures(
    batches: Batches, matching: LineDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the digest, line key and band keys of each distinct non-blank line in each chunk."""
    for batch in iter_text_chunks(batches):
        first_occurrences: dict[bytes, tuple[int, int]] = {}
        for doc_id, text in sorted(
            zip(batch["doc_id"].to_pylist(), to_utf8_bytes(batch["text"]))
        ):
            for line_no, line in enumerate(text.split(b"\n")):
                first_occurrences.setdefault(line, (doc_id, line_no))
        if lines := list(filter(bytes.strip, first_occurrences)):
            doc_ids, line_nos = np.array([first_occurrences[line] for line in lines]).T
            band_keys = compute_band_keys(lines, matching).astype("<i8").ravel()
            columns = {
                "digest": pa.array(map(xxhash.xxh3_128_digest, lines), pa.binary()),
                "doc_id": doc_ids,
                "line_no": line_nos.astype(np.int32),
                "bands": _to_binary_array(
                    band_keys, np.arange(len(lines) + 1) * matching.bands
                ),
            }
            yield pa.record_batch(columns)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array with one element per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(values.view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def _coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least `min_rows` rows. The last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _flag_adjacent_duplicates(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each value equals the previous one, and whether it equals the next."""
    equal = sorted_values[1:] == sorted_values[:-1]
    return np.append(False, equal), np.append(equal, False)


def _pack_bucket_members(
    batches: Batches, bands: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack the members of all buckets into binary rows keyed by `shard`.

    When lines already share a bucket within a batch, only one is sent to that bucket's shard. The
    rest are known to be shared and are distributed evenly, so large buckets do not cause skew.
    """
    for batch in _coalesce_batches(batches, _MEMBERS_PER_BATCH // bands):
        buckets = np.frombuffer(b"".join(to_utf8_bytes(batch["bands"])), "<i8")
        order = buckets.argsort()
        buckets = buckets[order]
        line_indices = order // bands
        equals_prev, equals_next = _flag_adjacent_duplicates(buckets)
        members = np.empty(len(buckets), _MEMBER_DTYPE)
        members["bucket"], members["shared"] = buckets, equals_prev | equals_next
        for name in _LINE_KEYS:
            members[name] = batch[name].to_numpy()[line_indices]
        first_members = members.compress(~equals_prev)
        other_members = members.compress(equals_prev)
        bucket_shard_ids = ((buckets[~equals_prev] >> 32) + 2**31) * shards >> 32
        balanced_shard_ids = (
            np.arange(len(other_members)) * shards // max(len(other_members), 1)
        )
        for subset, shard_ids in (
            (first_members, bucket_shard_ids),
            (other_members, balanced_shard_ids),
        ):
            if len(subset):
                starts = find_run_starts(shard_ids)
                packed = _to_binary_array(subset, np.append(starts, len(subset)))
                yield pa.record_batch({"shard": shard_ids[starts], "members": packed})


def _unpack_shared_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, _ in rebatch_by_group(batches, make_group_finder("shard")):
        members = np.frombuffer(
            b"".join(to_utf8_bytes(batch["members"])), _MEMBER_DTYPE
        )
        buckets = members["bucket"].copy()
        order = buckets.argsort()
        equals_prev, equals_next = _flag_adjacent_duplicates(buckets[order])
        is_shared = members["shared"].copy()
        is_shared[order[equals_prev | equals_next]] = True
        members = members.compress(is_shared)
        yield pa.record_batch(
            {name: members[name].copy() for name in ("bucket", *_LINE_KEYS)}
        )


def _verify_candidates(
    batches: Batches, matching: LineDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in rebatch_by_group(
        iter_text_chunks(batches), make_group_finder("tile")
    ):
        hashes, line_offsets = _hash_shingles(
            to_utf8_bytes(batch["text"]), matching.shingle_chars
        )
        pairs = []
        for start, stop in pairwise(tile_offsets):
            offsets = line_offsets[start : stop + 1]
            is_similar = (
                pairwise_jaccard(
                    hashes[offsets[0] : offsets[-1]], offsets[1:] - offsets[:-1]
                )
                >= matching.threshold
            )
            pairs.append(np.add(is_similar.nonzero(), start))
        left, right = batch["node"].to_numpy()[np.concatenate(pairs, axis=1)]
        yield build_spanning_edges(left[left < right], right[left < right])


def pairwise_jaccard(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity matrix from concatenated shingle `hashes` and per-line `counts`."""
    n_lines = len(counts)
    # Replace each hash's low bits with the line index so one sort orders by both hash and line.
    mask = np.uint64(2 ** n_lines.bit_length() - 1)
    packed_keys = np.sort(
        hashes & ~mask | np.arange(n_lines, dtype=np.uint64).repeat(counts)
    )
    line_indices = (packed_keys & mask).view(np.int64)
    shingle_ids = sizes_to_offsets((packed_keys[1:] ^ packed_keys[:-1]) > mask)
    intersections = np.zeros((n_lines, n_lines))
    for start in range(0, shingle_ids[-1] + 1, _SHINGLES_PER_BATCH):
        chunk = slice(*shingle_ids.searchsorted([start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros((shingle_ids[chunk][-1] - start + 1, n_lines), np.float32)
        incidence[shingle_ids[chunk] - start, line_indices[chunk]] = 1
        intersections += incidence.T @ incidence
    sizes = intersections.diagonal()
    return intersections / (sizes[:, None] + sizes - intersections)
