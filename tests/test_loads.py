"""Tests for loads, merges and exports, including their output files. Invalid lines are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from farelane import schema
from farelane.files import Folder
from farelane.plans import exports, loads
from farelane.sinks.runs import current_run
from farelane.sources.archive import read_archive, write_archive
from tests.compare import collect_sorted_rows
from tests.made_up import (
    at,
    create_df,
    to_csv_line,
    create_lines_df,
    make_message,
    make_trip,
    create_trips_df,
)

VALID_LINE = to_csv_line(make_trip())


def read_part_file_lines(folder: Folder | Path) -> list[str]:
    """Return the lines of a folder's part files, in file name order."""
    part_files = sorted(Path(getattr(folder, "path", folder)).glob("part-*"))
    data = b"".join(part_file.read_bytes() for part_file in part_files)
    return (
        (gzip.decompress(data) if part_files[0].suffix == ".gz" else data)
        .decode()
        .splitlines()
    )


def test_reload_supersedes_previous_run_without_deleting_files(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    output_dir = tmp_path / "tables"
    archive_dir.mkdir()
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("not the loader's")
    (archive_dir / "day.csv.gz").write_bytes(
        gzip.compress(f"header\r\n{VALID_LINE}\n\n{VALID_LINE}".encode())
    )
    for _ in range(2):
        load_result = loads.load_archive(spark, str(archive_dir), str(output_dir))
    assert (
        collect_sorted_rows(load_result.trips)
        == [("day.csv.gz", *make_trip().values())] * 2
    )
    assert collect_sorted_rows(load_result.quarantine) == [
        ("day.csv.gz", "field_count", 1, None, "header")
    ]
    assert sorted(entry.name for entry in output_dir.iterdir()) == [
        "notes.txt",
        "run=1",
        "run=2",
    ]


def test_write_archive_partitions_by_file_name_and_preserves_line_order(
    spark, tmp_path
):
    files = {"a.csv.gz": [f"line {n}" for n in range(40)], "b.csv.gz": ["\ufeffmarked"]}
    write_archive(create_lines_df(spark, **files), str(tmp_path / "archive"))
    assert (
        read_part_file_lines(tmp_path / "archive" / "file=a.csv.gz")
        == files["a.csv.gz"]
    )
    lines_df = read_archive(spark, str(tmp_path / "archive")).filter("raw_line != ''")
    assert collect_sorted_rows(lines_df) == sorted(
        (name, line) for name in files for line in files[name]
    )


def test_strict_load_writes_no_rows_from_rejected_file(spark, folder):
    lines_df = create_lines_df(
        spark,
        bad=[VALID_LINE, "oops", " "],
        blank=[""],
        good=[VALID_LINE, "", VALID_LINE],
    )
    for _ in range(2):
        report_df = loads.load_lines_strict(lines_df, folder.path)
    assert collect_sorted_rows(report_df) == [
        ("bad", 3, 2, 2, False, 0),
        ("blank", 0, 0, None, True, 0),
        ("good", 2, 0, None, True, 2),
    ]
    with pytest.raises(PySparkException, match="'oops'"):
        loads.load_lines_strict(
            create_lines_df(spark, bad=[VALID_LINE, "oops"]), folder.path, fail=True
        )
    stored_df = spark.read.parquet((current_run(folder) / "trips").path)
    assert collect_sorted_rows(stored_df, "file_name", "line_id") == [
        ("good", 5),
        ("good", 7),
    ]


def test_interrupted_merge_leaves_table_readable_and_can_be_retried(
    spark, folder, monkeypatch
):
    days = [at("10:00", day) for day in (1, 2, 3)]
    lines_df = create_lines_df(spark, a=[to_csv_line(make_trip(day)) for day in days])
    updated_trips = [
        make_trip(day, tip_amount=tip) for tip in (3.0, 4.0) for day in days[:2]
    ]
    messages_df = create_df(
        spark,
        [make_message(*args) for args in enumerate(updated_trips)],
        schema.MESSAGES,
    )
    history = loads.TripHistory(spark, folder.path)
    history.merge_lines(lines_df)

    allowed_moves = iter([Folder.move_to])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "move_to", lambda self, target: next(allowed_moves)(self, target)
        )
        history.merge_messages(messages_df)
    assert collect_sorted_rows(history.read(), "tip_amount") == [(2,), (2,), (4,)]

    history.merge_messages(messages_df)
    history.merge_lines(lines_df)
    assert collect_sorted_rows(
        history.read(), "dropoff_datetime", "tip_amount", "origin"
    ) == [
        (days[0], 4, "feed"),
        (days[1], 4, "feed"),
        (days[2], 2, "archive"),
    ]


def test_export_supersedes_previous_run_and_round_trips(spark, folder):
    output_dir = folder / "export"
    exports.export_trips(
        create_trips_df(spark, [make_trip(medallion="OLD")]), output_dir.path
    )
    trips_df = create_trips_df(
        spark, [make_trip(), make_trip(payment_type="a,b"), make_trip(tip_amount=None)]
    )
    exported_df = exports.export_trips(trips_df, output_dir.path)
    run_dir = current_run(output_dir)
    assert collect_sorted_rows(exported_df) == [
        (1, *read_part_file_lines(run_dir / "lines"))
    ]
    assert collect_sorted_rows((run_dir / "unwritable").read(schema.TRIPS), "seq") == [
        (2,),
        (3,),
    ]
    load_result = loads.load_archive(
        spark, (run_dir / "lines").path, (folder / "loaded").path
    )
    assert collect_sorted_rows(load_result.trips, *schema.RECORD_FIELDS) == [
        tuple(make_trip().values())
    ]


def test_text_report_ends_each_window_with_its_label(spark, folder):
    top_route = {"start": (12, 34), "end": (56, 78)}
    trips = [
        make_trip("09:40"),
        make_trip("09:10"),
        make_trip("09:00", **top_route),
        make_trip("09:29", **top_route),
    ]
    exports.export_top_routes(create_trips_df(spark, trips), folder.path)
    assert read_part_file_lines(current_run(folder) / "report") == [
        "(34.012.078.056.0,2)",
        "(163.0155.0161.0157.0,1)",
        "(-------------------------------------Fri Mar 01 09:30:00 UTC 2024,0)",
        "(163.0155.0161.0157.0,1)",
        "(-------------------------------------Fri Mar 01 10:00:00 UTC 2024,0)",
    ]
