import gzip

import pytest

from farelane import cli
from tests.compare import collect_sorted_rows
from tests.made_up import (
    to_csv_line,
    make_message,
    add_sequence_numbers,
    make_trip,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, few_partitions, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def run_cli(*args) -> None:
    cli.main([str(arg) for arg in args])


def test_list_describes_all_queries_and_jobs(capsys):
    run_cli("list")
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in (*cli.QUERY_REGISTRY, *cli.JOBS))


def test_query_writes_result(spark, tmp_path):
    write_tables(tmp_path, add_sequence_numbers([make_trip(), make_trip()]))
    run_cli("query", "daily_tips", "--data", tmp_path, "--output", tmp_path / "result")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "tips"
    ) == [(4,)]


def test_export_and_load(tmp_path, capsys):
    write_tables(tmp_path, add_sequence_numbers([make_trip(), make_trip()]))
    run_cli(
        "export", "--source", tmp_path / "trips.parquet", "--output", tmp_path / "csv"
    )
    run_cli(
        "load",
        "--source",
        tmp_path / "csv" / "run=1" / "lines",
        "--output",
        tmp_path / "loaded",
    )
    assert "Loaded 2 trips and quarantined 0 lines." in capsys.readouterr().out


def test_load_can_reject_files_with_malformed_lines(tmp_path, capsys):
    archive = tmp_path / "archive"
    archive.mkdir()
    for name, extra_line in (("good.csv.gz", ""), ("bad.csv.gz", "made-up damage")):
        (archive / name).write_bytes(
            gzip.compress(f"{to_csv_line(make_trip())}\n{extra_line}".encode())
        )
    run_cli(
        "load",
        "--source",
        archive,
        "--output",
        tmp_path / "loaded",
        "--bad-lines",
        "refuse-file",
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|bad.csv.gz|2|1|false|0|\n|good.csv.gz|1|0|true|1|" in stdout


def test_merge(tmp_path, capsys):
    write_tables(
        tmp_path,
        messages=[
            make_message(0, make_trip()),
            make_message(1, make_trip(tip_amount=3.0)),
        ],
    )
    run_cli(
        "merge",
        "--messages",
        tmp_path / "trip_messages.parquet",
        "--output",
        tmp_path / "history",
    )
    assert "The history holds 1 trips." in capsys.readouterr().out


def test_resumed_job_processes_only_new_files(tmp_path, capsys):
    archive = tmp_path / "archive"
    output = tmp_path / "totals"
    archive.mkdir()
    for name in ("a.csv.gz", "b.csv.gz"):
        (archive / name).write_bytes(gzip.compress(to_csv_line(make_trip()).encode()))
        run_cli(
            "run", "archive-totals", "--source", archive, "--output", output, "--once"
        )
    run_cli("show", "archive-totals", "--output", output)
    assert "|2024-03-01|A|2|16.0|4.0|" in capsys.readouterr().out.replace(" ", "")


def test_max_lateness_is_rejected_when_unsupported(tmp_path):
    with pytest.raises(SystemExit, match="does not take"):
        run_cli(
            "run",
            "ingest",
            "--source",
            tmp_path,
            "--output",
            tmp_path,
            "--max-lateness",
            60,
        )


def test_applies_job_options_and_rejects_unsupported_or_changed_options(
    tmp_path, topic, capsys
):
    topic.send(make_trip("10:00"), make_trip("10:45"), make_trip("10:50", start=(9, 9)))
    path_args = "--source", topic.path, "--output", tmp_path / "out"
    run_cli("run", "top-routes", *path_args, "--once", "--window", 3600, "--k", 1)
    run_cli("show", "top-routes", "--output", tmp_path / "out")
    assert capsys.readouterr().out.splitlines()[1:] == [
        "|2024-03-01 10:00:00|1|155|163|157|161|2|"
    ]
    with pytest.raises(SystemExit, match="does not take --threshold"):
        run_cli("run", "top-routes", *path_args, "--threshold", 60)
    with pytest.raises(ValueError, match="begun with"):
        run_cli("run", "top-routes", *path_args, "--once")


def test_ordered_job_consumes_all_topic_partitions(tmp_path, topic, capsys):
    topic.deliver(
        [make_message(0, make_trip("10:00"), 0), make_message(1, make_trip("10:12"), 1)]
    )
    job_args = (
        "run",
        "idle-mean-alerts",
        "--messages",
        topic.path,
        "--output",
        tmp_path / "out",
    )
    with pytest.raises(SystemExit, match="--partitions"):
        run_cli(*job_args)
    run_cli(*job_args, "--partitions", 0, 1, "--threshold", 60, "--finish", "--echo")
    assert "|Q3|2|120000.0|" in capsys.readouterr().out


def test_per_batch_report_echoes_every_row(tmp_path, topic, capsys):
    topic.send(*(make_trip(start=(x, 5)) for x in range(1, 26)))
    path_args = "--source", topic.path, "--output", tmp_path / "out"
    run_cli("run", "batch-route-tips", *path_args, "--once", "--echo")
    assert capsys.readouterr().out.count("|Q6|0|") == 25


def test_publish_and_repair(tmp_path, capsys):
    write_tables(
        tmp_path,
        add_sequence_numbers(
            [make_trip("10:00"), make_trip("10:30"), make_trip("10:01")]
        ),
    )
    run_cli(
        "publish",
        "--source",
        tmp_path / "trips.parquet",
        "--output",
        tmp_path / "report",
    )
    run_cli("repair", "--output", tmp_path / "report")
    corrections = capsys.readouterr().out.splitlines()[1:]
    assert corrections == ["|2024-03-01 10:00:00|155|163|157|161|1|1|1|2|"]
