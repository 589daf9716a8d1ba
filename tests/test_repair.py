"""Tests for repairing a published report with late-arriving trips."""

import pytest

from farelane.files import Folder
from farelane.plans.repair import RouteReport
from tests.compare import collect_sorted_rows
from tests.feeding import crash
from tests.made_up import at, make_trip, create_trips_df

REPORT_COLUMNS = (
    "start_cell_x",
    "published_rank",
    "published_trips",
    "corrected_rank",
    "corrected_trips",
)


def test_repair_runs_incrementally_and_can_be_retried_after_failure(
    spark, folder, few_partitions, monkeypatch
):
    trips = [
        make_trip("10:29:59", start=(1, 1)),
        make_trip("10:30", start=(2, 1)),
        *[make_trip("10:00", start=(3, 1))] * 2,
        make_trip(at("10:00", 3), start=(4, 1)),
        make_trip(at("10:00", 2), start=(5, 1)),
    ]
    report = RouteReport.publish(create_trips_df(spark, trips), folder.path, k=1)
    assert collect_sorted_rows(report.late_trips.read(), "seq") == [(3,), (4,), (6,)]
    assert collect_sorted_rows(report.comparison(), *REPORT_COLUMNS) == [
        (x, 1, 1, 1, 1) for x in (1, 2, 4)
    ]

    report.repair(["2024-03-01"])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(Folder, "move_to", crash)
        report.repair()
    partially_repaired_rows = [
        (1, 1, 1, None, 1),
        (2, 1, 1, 1, 1),
        (3, None, 0, 1, 2),
        (4, 1, 1, 1, 1),
    ]
    assert (
        collect_sorted_rows(report.comparison(), *REPORT_COLUMNS)
        == partially_repaired_rows
    )
    RouteReport.at(spark, folder.path, k=1).repair()
    assert collect_sorted_rows(report.comparison(), *REPORT_COLUMNS) == [
        *partially_repaired_rows,
        (5, None, 0, 1, 1),
    ]
