"""Audit a replica of a WARC collection using Merkle trees.

Each file has a tree whose leaves are records and whose inner nodes are byte ranges. Files with
equal roots need only one comparison. For the rest, only mismatched subtrees are traversed, down to
the corrupt records. Only digests are shuffled, never record contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import warc
from farelane.llm.tables import broadcast_if_small
from farelane.scratch import materialize

RANGE_BYTES = (64 << 10, 2 << 20, 64 << 20)
_WHOLE_FILE_BYTES = 1 << 62
_NODE_KEYS = ["archive", "offset"]


@dataclass(frozen=True)
class MerkleTrees:
    """A replica's Merkle trees, stored as one table of `archive`, `offset` and `digest` per level.

    The first level holds the records and the last holds the roots. In between, a node at level n
    covers the records that start within one range of `spans[n - 1]` bytes.
    """

    spans: tuple[int, ...]
    levels: tuple[DataFrame, ...]


def hash_records(
    spark: SparkSession, path: str, version: str = warc.VERSION
) -> DataFrame:
    """Return each record's `archive`, `offset`, `length`, `record_id`, `url` and SHA-256 `digest`.

    The digest excludes the record terminator, so it is independent of the position in the file.
    """
    record = F.col("record")
    terminator_length = F.when(
        record.endswith(warc.RECORD_END), len(warc.RECORD_END)
    ).otherwise(0)
    digest = _sha256(
        F.substr(
            record.cast("binary"), F.lit(1), F.octet_length(record) - terminator_length
        )
    )
    headers = {"record_id": "WARC-Record-ID", "url": "WARC-Target-URI"}
    header_columns = {
        name: F.make_valid_utf8(warc.extract_header(record, header))
        for name, header in headers.items()
    }
    hashed = warc.read_archives(spark, path, version).withColumns(
        {**header_columns, "digest": digest}
    )
    return warc.with_offsets(hashed.drop("record"))


def build_trees(
    records: DataFrame, range_bytes: Sequence[int] = RANGE_BYTES
) -> MerkleTrees:
    """Build Merkle trees from `hash_records` output, with a level per range size plus the roots."""
    if any(larger % smaller for smaller, larger in pairwise(range_bytes)):
        raise ValueError("Each range size must be a multiple of the one before.")
    spans = (*range_bytes, _WHOLE_FILE_BYTES)
    levels = [materialize(records)]
    for span in spans:
        entry = F.concat_ws(" ", "offset", "length", F.hex("digest")).alias("entry")
        children = F.sort_array(F.collect_list(F.struct("offset", entry)))["entry"]
        nodes = (
            levels[-1]
            .groupBy("archive", _range_start(span).alias("start"))
            .agg(
                F.sum("length").alias("length"),
                _sha256(F.concat_ws("\n", F.lit(str(span)), children)).alias("digest"),
            )
        )
        levels.append(materialize(nodes.withColumnRenamed("start", "offset")))
    return MerkleTrees(spans, tuple(levels))


def compare_roots(expected: MerkleTrees, actual: MerkleTrees) -> DataFrame:
    """Return each `archive` in either replica with both roots (hex or null) and an `intact` flag."""
    return _join_replicas(expected.levels[-1], actual.levels[-1]).selectExpr(
        "archive",
        "lower(hex(expected.digest)) AS expected_root",
        "lower(hex(actual.digest)) AS actual_root",
        "expected.digest <=> actual.digest AS intact",
    )


def locate_corruption(expected: MerkleTrees, actual: MerkleTrees) -> DataFrame:
    """Return each `archive` and `offset` where the replicas differ, with `url` and both lengths.

    `finding` classifies the expected record. It is `moved` if it is intact at another offset, which
    applies to all records after deleted or inserted bytes. It is `changed` if an unmatched actual
    record has the same id or offset, and `missing` otherwise. Any other unmatched actual record is
    `extra`. Duplicates within a file all count as moved if one does. Empty replicas produce no
    findings.
    """
    if expected.spans != actual.spans:
        raise ValueError("The trees were built with different range sizes.")
    mismatches = _find_mismatched_nodes(expected.levels[-1], actual.levels[-1])
    for level, span in reversed(list(enumerate(expected.spans))):
        parents = broadcast_if_small(
            mismatches.select("archive", F.col("offset").alias("parent"))
        )
        children = (
            trees.levels[level]
            .withColumn("parent", _range_start(span))
            .join(parents, ["archive", "parent"], "semi")
            for trees in (expected, actual)
        )
        mismatches = _find_mismatched_nodes(*children)
    return _classify_mismatches(materialize(mismatches))


def audit_replicas(expected: MerkleTrees, actual: MerkleTrees) -> DataFrame:
    """Join `compare_roots` to `locate_corruption`. An intact file has one row with no finding."""
    return compare_roots(expected, actual).join(
        locate_corruption(expected, actual), "archive", "left"
    )


def _sha256(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))


def _range_start(span: int) -> Column:
    return F.col("offset") - F.col("offset") % span


def _join_replicas(expected: DataFrame, actual: DataFrame) -> DataFrame:
    def nest_columns(nodes: DataFrame, name: str) -> DataFrame:
        return nodes.select(
            *_NODE_KEYS, F.struct(*nodes.drop(*_NODE_KEYS).columns).alias(name)
        )

    return nest_columns(expected, "expected").join(
        nest_columns(actual, "actual"), _NODE_KEYS, "full"
    )


def _find_mismatched_nodes(expected: DataFrame, actual: DataFrame) -> DataFrame:
    match_condition = (
        "expected.digest <=> actual.digest AND expected.length <=> actual.length"
    )
    return _join_replicas(expected, actual).filter(f"NOT ({match_condition})")


def _classify_mismatches(mismatches: DataFrame) -> DataFrame:
    """Classify mismatched records as moved, changed, missing or extra."""
    expected, actual = (
        mismatches.filter(f"{side} IS NOT NULL").select(*_NODE_KEYS, f"{side}.*")
        for side in ("expected", "actual")
    )
    moved, missing, extra = _match_records(expected, actual, "digest", "length")
    id_matches, missing, extra = _match_records(
        materialize(missing), materialize(extra), "record_id"
    )
    offset_matches, missing, extra = _match_records(missing, extra, "offset")
    findings = (
        moved.withColumn("finding", F.lit("moved")),
        id_matches.unionByName(offset_matches).withColumn("finding", F.lit("changed")),
        missing.withColumn("finding", F.lit("missing")),
        extra.withColumn("finding", F.lit("extra")).withColumnRenamed(
            "length", "actual_length"
        ),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), findings
    ).selectExpr(
        *_NODE_KEYS, "finding", "url", "length AS expected_length", "actual_length"
    )


def _match_records(
    expected: DataFrame, actual: DataFrame, *match_columns: str
) -> tuple[DataFrame, ...]:
    """Return matched expected records with `actual_length`, then each side's unmatched records."""
    join_keys = ["archive", *match_columns]
    actual_lengths = actual.groupBy(*join_keys).agg(
        F.min("length").alias("actual_length")
    )
    unmatched_actual = actual.join(
        expected.select(*join_keys).distinct(), join_keys, "anti"
    )
    return (
        expected.join(actual_lengths, join_keys),
        expected.join(actual_lengths, join_keys, "anti"),
        unmatched_actual,
    )
