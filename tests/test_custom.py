"""Tests for operators that take user-defined functions instead of column expressions."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from farelane.operators import custom
from farelane.plans.custom import TIPS_BY_WAIT
from farelane.session import defaults
from farelane.streaming.custom import CustomJob
from tests.compare import collect_sorted_rows
from tests.made_up import at, make_trip, create_trips_df


def test_reduce_by_key_merges_across_batches_and_tasks(spark):
    rows = [
        (key, step * n)
        for key, step in (("a", 12), ("b", 6), (None, 5))
        for n in range(2, 40)
    ]
    rows.append(("alone", 7))
    df = spark.createDataFrame(rows, "key string, n bigint")
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        reduced = dict(collect_sorted_rows(custom.reduce_by_key(df, ["key"], np.gcd)))
    assert reduced == {
        key: math.gcd(*(n for k, n in rows if k == key)) for key, _ in rows
    }


def test_mergeable_function_matches_with_and_without_partial_aggregation(spark):
    df = spark.range(200).selectExpr("id < 150 AS early", "id")
    for mergeable in (False, True):
        top_rows_df = custom.apply_to_groups(
            df, ["early"], lambda pdf: pdf.nlargest(2, "id"), mergeable=mergeable
        )
        assert collect_sorted_rows(top_rows_df, "id") == [
            (148,),
            (149,),
            (198,),
            (199,),
        ]


@pytest.mark.parametrize("partitions", [2, 200])
def test_udf_receives_entire_window_regardless_of_partition_count(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = session.range(1000).selectExpr("0 AS window", "id")
    above_mean_df = custom.apply_to_groups(
        df, ["window"], lambda pdf: pdf[pdf.id > pdf.id.mean()]
    )
    assert collect_sorted_rows(above_mean_df, "id") == [(n,) for n in range(500, 1000)]
    median_df = custom.apply_to_groups(
        df,
        ["window"],
        lambda pdf: pd.DataFrame({"median": [pdf.id.median()]}),
        "median double",
    )
    assert collect_sorted_rows(median_df) == [(0, 499.5)]


def test_report_supports_custom_output_schema_in_batch_and_streaming(
    spark, folder, few_partitions
):
    report = replace(
        TIPS_BY_WAIT,
        pick=lambda bands: pd.DataFrame(
            {"bands": [len(bands)], "mean": [bands.n_trips.mean()]}
        ),
        picked_schema="bands int, mean double",
    )
    trips_df = create_trips_df(
        spark, [make_trip(dropoff) for dropoff in ("10:00", "10:11", "10:22", "12:00")]
    )
    job = CustomJob(folder, report)
    for batch_id, batch_df in enumerate(
        [trips_df.where("seq < 3"), trips_df.where("seq >= 3")]
    ):
        job.process(job.prepare(batch_df), batch_id)
    assert (
        collect_sorted_rows(report.over_history(trips_df))
        == collect_sorted_rows(job.result())
        == [(at("00:00"), 2, 1.5)]
    )


def test_batch_writes_only_updated_keys_and_can_clear_window_result(
    spark, folder, few_partitions
):
    report = replace(
        TIPS_BY_WAIT,
        key=lambda fares: fares.wait_secs.map(
            lambda wait: "long" if wait > 900 else None
        ),
        pick=lambda bands: bands if bands.n_trips.sum() < 3 else bands.head(0),
    )
    trips_df = create_trips_df(
        spark, [make_trip(dropoff) for dropoff in ("10:00", "10:11", "12:00", "12:11")]
    )
    job = CustomJob(folder, report)
    job.process(job.prepare(trips_df.where("seq < 4")), 0)
    assert job.result().count() == 2
    for _ in range(2):
        job.process(job.prepare(trips_df.where("seq = 4")), 1)
    assert collect_sorted_rows(
        job.reduced.read().where("changed_in = 1"), "key", "n_trips"
    ) == [(None, 2)]
    assert job.result().isEmpty()


def test_map_filter_and_computed_column(spark):
    doubled_df = custom.map_rows(spark.range(4), lambda pdf: pdf * 2, "id bigint")
    filtered_df = custom.filter_rows(doubled_df, lambda pdf: pdf["id"] > 2)
    keyed_df = custom.with_computed_column(
        filtered_df, lambda pdf: "#" + pdf["id"].astype(str), "key", "string"
    )
    assert collect_sorted_rows(keyed_df) == [(4, "#4"), (6, "#6")]
