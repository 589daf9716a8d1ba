"""Nearby-row counts are exact regardless of how keys are sliced, and shuffle few rows."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest

from farelane.operators.patterns import count_nearby_points
from farelane.operators.running import total
from farelane.plans import supply
from tests.compare import collect_sorted_rows
from tests.made_up import at, make_trip, create_trips_df
from tests.metrics import collect_task_metrics

TIME_TOLERANCE = timedelta(minutes=5)


def generate_skewed_rows(seed: int, n_rows: int) -> list[dict]:
    """Generate rows with two hot keys, a hot timestamp, boundary times and one dominant taxi."""
    rng = random.Random(seed)
    return [
        {
            "seq": seq,
            "key": rng.choice(["hot"] * 4 + [None] * 2 + [f"cold{rng.randrange(9)}"]),
            "time": at("10:00")
            + timedelta(minutes=rng.choice([20, *rng.sample(range(40), 2)]))
            + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1])),
            "taxi": rng.choice(["A"] * 25 + ["B", "a", None]),
        }
        for seq in range(n_rows)
    ]


@pytest.mark.parametrize("n_points", [12, 300])
def test_counts_and_next_point_from_different_taxi_match_brute_force(
    spark, any_slicing, n_points
):
    probes = generate_skewed_rows(1, 300)
    points = [
        row | {"weight": 1 + row["seq"] % 3}
        for row in generate_skewed_rows(2, n_points)
    ]

    def compute_expected_row(probe: dict) -> tuple:
        probe_time = probe["time"]
        same_key_rows = [row for row in points if row["key"] == probe["key"]]
        following_rows = [row for row in same_key_rows if row["time"] >= probe_time]
        return (
            *probe.values(),
            sum(
                row["weight"]
                for row in same_key_rows
                if probe_time - TIME_TOLERANCE < row["time"] < probe_time
            ),
            sum(
                row["weight"]
                for row in following_rows
                if row["time"] < probe_time + TIME_TOLERANCE
            ),
            min(
                (row["time"] for row in following_rows if row["taxi"] != probe["taxi"]),
                default=None,
            ),
            sum(row["weight"] for row in following_rows) or None,
        )

    input_dfs = (
        spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (probes, points)
    )
    counts_df = count_nearby_points(
        *input_dfs,
        ["key"],
        ["time", "seq"],
        TIME_TOLERANCE,
        unlike="taxi",
        rest=total("weight"),
    )
    assert collect_sorted_rows(counts_df) == list(map(compute_expected_row, probes))


def test_pickups_and_dropoffs_are_shuffled_only_by_taxi_and_by_cell(spark):
    trips = [
        make_trip(
            at("10:00") + timedelta(minutes=n),
            start=(5, 5),
            end=(5, 5),
            medallion=str(n % 7),
        )
        for n in range(500)
    ]
    trips_df = create_trips_df(spark, trips)
    tasks = collect_task_metrics(
        spark, lambda: supply.pickups_near_dropoffs(trips_df).collect()
    )
    assert sum(
        task.shuffleWriteMetrics().recordsWritten() for task in tasks
    ) == 4 * len(trips)
