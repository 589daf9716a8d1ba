"""Compare the ordered operators with brute-force results, with hot keys split into many slices."""

import random
import statistics
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelane.operators import joins
from farelane.operators.arrival import with_trailing_sum_by_arrival
from farelane.operators.chains import (
    find_next_above_threshold,
    build_next_greater_chains,
)
from farelane.operators.quantiles import compute_median_bounds
from farelane.operators.running import (
    add_lead_columns,
    max_aggregate,
    previous,
    add_reverse_running_aggregates,
    running,
    total,
)
from farelane.operators.slicing import (
    MAX_SLICE_ROWS_SETTING,
    SLICE,
    SlicePlan,
    max_slices,
)
from farelane.operators.windows import (
    aggregate_hopping_windows,
    add_leading_sums,
    add_trailing_sums,
)
from farelane.session import defaults
from tests.compare import collect_column, collect_sorted_rows
from tests.made_up import at

KEY = ["key"]
ORDER = ["time", "seq"]
REACH = timedelta(minutes=5)


def _generate_events() -> list[dict]:
    """Generate events with two hot keys (one null) and a third of all rows at one timestamp."""
    rng = random.Random(1)
    return [
        {
            "seq": seq,
            "key": rng.choice(["hot"] * 4 + [None] * 2 + [f"cold{rng.randrange(40)}"]),
            "time": at("10:00")
            + timedelta(minutes=rng.choice([20, *rng.sample(range(40), 2)])),
            "value": rng.randrange(-20, 20),
        }
        for seq in range(400)
    ]


EVENTS = _generate_events()


def get_events_with_same_key(row) -> list[dict]:
    rows = (other for other in EVENTS if other["key"] == row["key"])
    return sorted(rows, key=lambda other: (other["time"], other["seq"]))


def get_events_up_to(row) -> list[dict]:
    rows = get_events_with_same_key(row)
    return rows[: rows.index(row) + 1]


def after(row) -> list[dict]:
    return get_events_with_same_key(row)[len(get_events_up_to(row)) :]


def values(rows) -> list[int]:
    return [row["value"] for row in rows]


@pytest.fixture
def events(spark, tiny_slices):
    return spark.createDataFrame(pa.Table.from_pylist(EVENTS))


def test_slices_are_ordered_and_balanced(events):
    slice_plan = SlicePlan.of(events, KEY, ORDER)
    slice_ids = collect_column(slice_plan.assign(events), SLICE)
    for key in ("hot", None):
        key_slice_ids = [
            slice_ids[row["seq"]] for row in get_events_with_same_key({"key": key})
        ]
        assert key_slice_ids == sorted(key_slice_ids)
        assert max(map(key_slice_ids.count, key_slice_ids)) < len(key_slice_ids) / 4
    assert len(set(slice_ids)) <= max_slices(events)


def test_duplicate_records_are_split_across_slices_at_default_size(spark):
    df = spark.range(900_000).selectExpr(
        "id AS seq", "IF(id < 300000, -1, id) AS key", "IF(id < 300000, 0, id) AS time"
    )
    slice_plan = SlicePlan.of(df, KEY, ORDER)
    max_slice_size = (
        slice_plan.assign(df)
        .groupBy("key", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 75_000


@pytest.mark.parametrize("n_rows", [20_000, 2_000_000])
def test_slice_size_stays_bounded_as_input_grows(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id AS seq", "IF(id % 10 = 0, -1, id DIV 50) AS key"
    )
    with defaults(spark, {MAX_SLICE_ROWS_SETTING: "500"}):
        sliced_df = SlicePlan.of(df, KEY, ["seq"]).assign(df)
    sizes_df = sliced_df.filter("key = -1").groupBy(SLICE).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 1500


def test_small_keys_are_not_sliced(spark):
    df = spark.range(300_000).selectExpr("id AS seq", "id DIV 100 AS key", "id AS time")
    assert not SlicePlan.of(df, KEY, ORDER).is_cut


def test_running_aggregates(events):
    sparse_value = F.when(F.col("value") < -17, F.col("value"))
    result = running(
        events, KEY, ORDER, sum=total("value"), rare=max_aggregate(sparse_value)
    )
    assert collect_sorted_rows(result, "seq", "sum", "rare") == [
        (
            row["seq"],
            sum(prefix),
            max((value for value in prefix if value < -17), default=None),
        )
        for row in EVENTS
        for prefix in [values(get_events_up_to(row))]
    ]


def test_running_aggregates_without_partition_keys(events):
    result = running(events, [], ["seq"], sum=total("value"))
    assert collect_column(result, "sum") == [
        sum(values(EVENTS[: n + 1])) for n in range(len(EVENTS))
    ]


def test_nulls_sort_first(events):
    with_nulls_df = events.withColumn(
        "place", F.when(F.col("value") > 0, F.col("value"))
    )
    result = running(with_nulls_df, [], ["place", "seq"], nth=total(F.lit(1)))
    expected = sorted(EVENTS, key=lambda row: (max(row["value"], 0), row["seq"]))
    assert collect_column(result, "seq", by="nth") == [row["seq"] for row in expected]


def test_reverse_running_aggregates(events):
    result = add_reverse_running_aggregates(events, KEY, ORDER, sum=total("value"))
    assert collect_column(result, "sum") == [
        sum(values([row, *after(row)])) for row in EVENTS
    ]


def test_lag_and_lead(events):
    expected_lag = [
        ([None] + [other["seq"] for other in get_events_up_to(row)])[-2]
        for row in EVENTS
    ]
    assert (
        collect_column(previous(events, KEY, ORDER, other="seq"), "other")
        == expected_lag
    )
    expected_lead = [
        next((other["seq"] for other in after(row)), None) for row in EVENTS
    ]
    assert (
        collect_column(add_lead_columns(events, KEY, ORDER, other="seq"), "other")
        == expected_lead
    )


def test_trailing_sums(events):
    result = add_trailing_sums(events, KEY, ORDER, REACH, sum=F.col("value"))
    assert collect_column(result, "sum") == [
        sum(
            other["value"]
            for other in get_events_up_to(row)
            if other["time"] > row["time"] - REACH
        )
        for row in EVENTS
    ]


def test_leading_sums(events):
    result = add_leading_sums(events, KEY, ORDER, REACH, sum=F.col("value"))
    assert collect_sorted_rows(
        result, "seq", "sum", F.col("last.seq").alias("last")
    ) == [
        (row["seq"], sum(values(window_rows)), [row, *window_rows][-1]["seq"])
        for row in EVENTS
        for window_rows in [
            [other for other in after(row) if other["time"] < row["time"] + REACH]
        ]
    ]


def test_trailing_sum_by_arrival(events):
    result = with_trailing_sum_by_arrival(
        events, KEY, ["seq"], "time", REACH, "value", "sum"
    )
    assert collect_column(result, "sum") == [
        sum(
            other["value"]
            for other in get_events_with_same_key(row)
            if other["seq"] <= row["seq"]
            and row["time"] - REACH < other["time"] <= row["time"]
        )
        for row in EVENTS
    ]


def test_find_next_above_threshold(events):
    result = find_next_above_threshold(
        events, KEY, ORDER, "value", F.col("value") + 15, "seq", "found"
    )
    assert collect_column(result, "found") == [
        next(
            (
                other["seq"]
                for other in after(row)
                if other["value"] > row["value"] + 15
            ),
            None,
        )
        for row in EVENTS
    ]


def test_next_greater_chains_across_value_patterns(spark, tiny_slices):
    rng, n = random.Random(2), 90
    series_by_pattern = {
        "rising": list(range(n)),
        "flat": [5] * n,
        "falling, then a peak": [*range(n - 1, 0, -1), 1000],
        "drifting up": [i + rng.randrange(30) for i in range(n)],
        "random": [rng.randrange(50) for _ in range(n)],
    }
    rows, expected = [], []
    for pattern, series in series_by_pattern.items():
        seq_offset = len(rows)
        for start, value in enumerate(series):
            chain = [start]
            for candidate in range(start, n):
                chain += [candidate] * (series[candidate] > series[chain[-1]])
            ids = [seq_offset + index for index in chain]
            rows.append({"seq": ids[0], "key": pattern, "value": float(value)})
            expected.append((ids[0], ids[:4], len(ids), ids[-1]))
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    chains_df = build_next_greater_chains(df, KEY, ["seq"], "value", "seq", steps=4)
    assert (
        collect_sorted_rows(chains_df, "seq", "chain", "chain_length", "chain_end")
        == expected
    )


def test_median_bounds(events):
    bounds_by_key = {
        row[0]: row[1:]
        for row in collect_sorted_rows(compute_median_bounds(events, KEY, "value"))
    }
    assert bounds_by_key == {
        row["key"]: (
            len(group_values),
            statistics.median_low(group_values),
            statistics.median_high(group_values),
        )
        for row in EVENTS
        for group_values in [values(get_events_with_same_key(row))]
    }


def test_interval_join_emits_each_pair_once_and_spreads_hot_timestamp_across_partitions(
    events,
):
    left_df = events.selectExpr("key", "seq AS a", "time AS a_time")
    right_df = events.selectExpr("key", "seq AS b", "time AS b_time")
    joined_df = joins.interval_join(left_df, right_df, KEY, "a_time", "b_time", REACH)
    pairs = collect_sorted_rows(joined_df, "a", "b", F.spark_partition_id())
    assert [pair[:2] for pair in pairs] == [
        (a["seq"], b["seq"])
        for a in EVENTS
        for b in EVENTS
        if a["key"] and a["key"] == b["key"] and abs(a["time"] - b["time"]) < REACH
    ]
    partition_ids = [pair[2] for pair in pairs]
    assert max(map(partition_ids.count, set(partition_ids))) < len(pairs) / 3


def test_hopping_window_size_must_be_multiple_of_slide(events):
    with pytest.raises(ValueError, match="whole number of slides"):
        aggregate_hopping_windows(
            events, "time", timedelta(minutes=7), REACH, KEY, sum=total("value")
        )
