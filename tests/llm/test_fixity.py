"""Tests for WARC files and fixity audits, using synthetic pages and injected corruption."""

import gzip
import random
import re
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelane.llm import fixity, warc
from farelane.session import defaults
from tests.compare import collect_sorted_rows
from tests.llm.made_up import generate_text

RANGES = (1024, 4096)


def write_pages(spark, pages: list[tuple], path, compressed: bool = False) -> None:
    pages_df = spark.createDataFrame(
        pages, "archive string, order long, url string, html string"
    )
    record = warc.build_resource_record(
        pages_df.order, pages_df.url, pages_df.html, datetime(2024, 3, 1)
    )
    warc.write_archives(pages_df.withColumn("record", record), str(path), compressed)


def find_archive_file(folder, archive: str):
    (path,) = (folder / f"archive={archive}").glob("part-*")
    return path


def split_by_length(data: bytes) -> dict[int, bytes]:
    """Return records keyed by offset, split on Content-Length as a standard WARC reader would."""
    records, offset = {}, 0
    while offset < len(data):
        header = re.compile(
            rb"WARC/1\.1\r\n.*?Content-Length: (\d+)\r\n\r\n", re.S
        ).match(data, offset)
        stop = header.end() + int(header[1]) + 4
        assert data[stop - 4 : stop] == b"\r\n\r\n"
        records[offset], offset = data[offset:stop], stop
    return records


def build_merkle_trees(spark, folder) -> fixity.MerkleTrees:
    return fixity.build_trees(fixity.hash_records(spark, str(folder)), RANGES)


@pytest.mark.parametrize("compressed", [False, True])
def test_pages_round_trip_with_correct_offsets(spark, tmp_path, compressed):
    bodies = [
        None,
        "",
        "é😀",
        "WARC/1.1 is\r\n\r\n",
        "twice",
        "twice",
        "long " * 40_000,
        "last",
    ]
    pages = [
        ("a", n, None if n else "http://a/\r\n", body) for n, body in enumerate(bodies)
    ]
    write_pages(spark, pages, tmp_path / "warc", compressed)
    data = find_archive_file(tmp_path / "warc", "a").read_bytes()
    records = split_by_length(gzip.decompress(data) if compressed else data)
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        records_df = warc.with_offsets(
            warc.read_archives(spark, str(tmp_path / "warc"))
        )
    assert collect_sorted_rows(
        records_df, "offset", "length", warc.extract_content(F.col("record"))
    ) == [
        (offset, len(records[offset]), (body or "").encode())
        for offset, body in zip(records, bodies)
    ]


def test_audit_locates_each_corruption_type(spark, tmp_path):
    rng = random.Random(14)
    primary = tmp_path / "primary"
    replica = tmp_path / "replica"
    names = "intact", "flipped", "cut", "shifted", "grown", "gone"
    pages = [
        (name, n, f"http://{name}", generate_text(rng, 60))
        for name in names
        for n in range(20)
    ]
    write_pages(spark, pages, primary)
    shutil.copytree(
        primary, replica, ignore=shutil.ignore_patterns(".*", "archive=gone")
    )
    records = {
        name: split_by_length(find_archive_file(primary, name).read_bytes())
        for name in names
    }
    offsets = {name: list(archive_records) for name, archive_records in records.items()}

    def splice(
        name: str, start: int, stop: int | None, replacement: bytes = b""
    ) -> None:
        data = bytearray(find_archive_file(replica, name).read_bytes())
        data[start:stop] = replacement
        find_archive_file(replica, name).write_bytes(data)

    original_size = find_archive_file(primary, "grown").stat().st_size
    splice("flipped", 0, 1, b"X")
    splice("flipped", offsets["flipped"][12] - 20, offsets["flipped"][12] - 19, b"\xff")
    splice("cut", offsets["cut"][18], None)
    splice("shifted", offsets["shifted"][17], offsets["shifted"][18])
    splice("grown", original_size, None, records["intact"][0])

    report_df = fixity.audit_replicas(
        build_merkle_trees(spark, primary), build_merkle_trees(spark, replica)
    )
    assert collect_sorted_rows(report_df, "archive", "intact", "offset", "finding") == [
        *(("cut", False, offset, "missing") for offset in offsets["cut"][18:]),
        *(("flipped", False, offsets["flipped"][n], "changed") for n in (0, 11)),
        *(("gone", False, offset, "missing") for offset in offsets["gone"]),
        ("grown", False, original_size, "extra"),
        ("intact", True, None, None),
        ("shifted", False, offsets["shifted"][17], "missing"),
        *(("shifted", False, offset, "moved") for offset in offsets["shifted"][18:]),
    ]


def test_records_in_matching_subtrees_are_not_compared(spark):
    column_exprs = (
        "'a' AS archive",
        "'' AS url",
        "string(id) AS record_id",
        "binary(string(id)) AS digest",
    )
    leaves_df = spark.range(50).selectExpr(
        *column_exprs, "id * 100 AS offset", "100L AS length"
    )
    trees = fixity.build_trees(leaves_df, RANGES)
    trees_without_leaves = fixity.MerkleTrees(
        trees.spans, (leaves_df.limit(0), *trees.levels[1:])
    )
    assert fixity.locate_corruption(trees, trees_without_leaves).isEmpty()


def test_empty_replicas_have_no_findings(spark, tmp_path):
    write_pages(spark, [], tmp_path / "warc")
    trees = build_merkle_trees(spark, tmp_path / "warc")
    assert fixity.audit_replicas(trees, trees).isEmpty()
