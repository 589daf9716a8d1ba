import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.functions import text
from farelane.functions.grid import COARSE_GRID, FINE_GRID, ROUTE_COLUMNS
from farelane.functions.money import to_cents, is_valid_amount
from farelane.functions.numbers import fraction_sort_key
from farelane.functions.student import critical_t
from farelane.functions.times import DAY, HALF_HOUR, HOUR, floor_time
from tests.compare import collect_column, collect_sorted_rows
from tests.made_up import at, make_trip, create_trips_df


@pytest.mark.parametrize("grid", [COARSE_GRID, FINE_GRID])
def test_bounds_check_matches_cell_indexes_at_grid_edges(spark, grid):
    edges = {
        "pickup_longitude": (grid.west, grid.west + grid.size * grid.cell_width),
        "dropoff_latitude": (grid.north, grid.north - grid.size * grid.cell_height),
    }
    trips = [
        make_trip(**{name: edge + steps * math.ulp(edge)})
        for name, bounds in edges.items()
        for edge in bounds
        for steps in range(-5, 6)
    ]
    indexes_in_bounds = (F.least(*grid.indexes()) >= 1) & (
        F.greatest(*grid.indexes()) <= grid.size
    )
    actual = collect_sorted_rows(
        create_trips_df(spark, trips), grid.holds_trip(), indexes_in_bounds
    )
    assert set(actual) == {(True, True), (False, False)}


def test_to_cents_rounds_decimal_value_half_away_from_zero(spark):
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.125,
        0.0049999,
        -0.0,
        123456789012.345,
        -1e16,
        2.5e20,
    ]
    amounts += (np.random.default_rng(0).integers(-(10**7), 10**7, 500) / 1000).tolist()
    expected = [
        int((Decimal(repr(x)) * 100).to_integral(ROUND_HALF_UP)) for x in amounts
    ]
    invalid_amounts = [None, math.nan, math.inf, -1e26, 1e300]
    trips_df = create_trips_df(
        spark, [make_trip(tip_amount=amount) for amount in amounts + invalid_amounts]
    )
    cents_df = trips_df.withColumn("cents", to_cents("tip_amount"))
    assert collect_column(cents_df, "cents") == expected + [None] * len(invalid_amounts)
    assert (
        collect_column(cents_df.filter(is_valid_amount("tip_amount")), "cents")
        == expected
    )


def test_fractions_sort_exactly_beyond_double_precision(spark):
    large_int = 2**62
    pairs = [
        (large_int + 1, large_int),
        (large_int + 2, large_int + 1),
        (1, 1),
        (-large_int - 1, large_int),
        (-1, 1),
        (0, 5),
        (1, large_int),
    ]
    sorted_df = spark.createDataFrame(pairs, "a bigint, b bigint").orderBy(
        fraction_sort_key("a", "b")
    )
    assert [tuple(row) for row in sorted_df.collect()] == sorted(
        pairs, key=lambda p: Fraction(*p)
    )


def test_floor_time_handles_pre_epoch_timestamps_and_offsets(spark):
    trips_df = create_trips_df(
        spark, [make_trip(datetime(1969, 12, 31, 23, 59, 59)), make_trip("03:59:59")]
    )
    time_col = "dropoff_datetime"
    floor_exprs = floor_time(time_col, HALF_HOUR), floor_time(time_col, DAY, 4 * HOUR)
    assert collect_sorted_rows(trips_df, *floor_exprs) == [
        (datetime(1969, 12, 31, 23, 30), datetime(1969, 12, 31, 4)),
        (at("03:30"), datetime(2024, 2, 29, 4)),
    ]


def test_critical_t_matches_published_values(spark):
    expected = {
        1: 12.706205,
        2: 4.302653,
        11: 2.200985,
        60: 2.000298,
        61: 1.999624,
        1000: 1.962339,
    }
    degrees_of_freedom_df = spark.createDataFrame(
        [(n,) for n in expected], "seq bigint"
    )
    actual = collect_column(
        degrees_of_freedom_df.withColumn("t", critical_t("seq", 0.95)), "t"
    )
    assert actual == pytest.approx(list(expected.values()), abs=1e-6)


def test_report_text_formatting(spark):
    df = spark.createDataFrame(
        [(12, 34, 56, 78, 22.0, 959_999)], [*ROUTE_COLUMNS, "tips", "ms"]
    )
    df = df.withColumn("window_start", F.expr("TIMESTAMP '2024-03-01 09:00:00'"))
    assert collect_sorted_rows(
        df,
        text.format_result_line(text.format_route_label(), "tips"),
        text.format_window_label(HALF_HOUR),
        text.format_idle_alert("ms", timedelta(minutes=10)),
    ) == [
        (
            "(34.012.078.056.0,22.0)",
            "Fri Mar 01 09:30:00 UTC 2024",
            "ALERT TIME IDLE BIGGER THAN 10 MINUTES: 15",
        )
    ]
