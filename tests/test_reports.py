"""Verify report logic with hand-computed cases, independently of the reference SQL."""

from datetime import timedelta

from farelane.plans import congestion, idle, profit, routes, supply, tips
from farelane.queries import history
from tests.compare import collect_column, collect_sorted_rows
from tests.made_up import at, make_trip, create_trips_df

FIVE_TRIPS = [
    make_trip("10:10", "10:00"),
    make_trip("10:30", "10:25"),
    make_trip("11:00", "10:50"),
    make_trip("11:10", "10:58"),
    make_trip("12:20", "12:10:01"),
]


def test_trailing_and_tumbling_counts_at_window_boundary(spark):
    trips_df = create_trips_df(
        spark, [make_trip(t) for t in ("10:00", "10:00", "10:29:59", "10:30")]
    )
    assert collect_column(routes.route_counts_trailing(trips_df), "n_trips") == [
        1,
        2,
        3,
        2,
    ]
    assert collect_column(
        routes.top_routes(trips_df), "n_trips", by="window_start"
    ) == [3, 1]


def test_top_routes_breaks_ties_by_cell(spark):
    trips_df = create_trips_df(
        spark, [make_trip(start=(x, 5)) for x in range(12, 0, -1)]
    )
    assert collect_column(
        routes.top_routes(trips_df), "start_cell_x", by="rank"
    ) == list(range(1, 11))


def test_lenient_validation_accepts_off_grid_pickups_and_zeroes_off_grid_dropoffs(
    spark,
):
    trips_df = create_trips_df(
        spark, [make_trip(), make_trip(start=(900, 900)), make_trip(end=(301, 1))]
    )
    assert collect_sorted_rows(
        tips.route_tip_max(trips_df), "route_key", "max_tip"
    ) == [
        ("155_163_157_161", 2.0),
        ("155_163_301_1", 0.0),
        ("900_900_157_161", 2.0),
    ]
    strict_df = routes.top_routes_hopping(trips_df, strict=True)
    assert (
        collect_sorted_rows(strict_df, "route_key", "n_trips")
        == [("155_163_157_161", 1)] * 6
    )


def test_idle_gaps_and_running_mean(spark):
    trips_df = create_trips_df(spark, FIVE_TRIPS)
    gaps = collect_column(idle.idle_gaps(trips_df), "idle_ms", by="first_seq")
    assert gaps == [900_000, 1_200_000, -120_000, 3_601_000]
    assert collect_sorted_rows(idle.idle_mean_alerts(trips_df)) == [(3, 1_050_000.0)]


def test_trips_exactly_one_hour_apart_are_not_paired(spark):
    trips_df = create_trips_df(spark, FIVE_TRIPS)
    pairs = collect_sorted_rows(
        idle.trip_pairs_within(trips_df), "first_seq", "n_pairs", "last_seq", "idle_ms"
    )
    assert pairs == [
        (1, 2, 3, 55 * 60_000),
        (2, 2, 4, 48 * 60_000),
        (3, 1, 4, -2 * 60_000),
    ]
    alerts = dict(
        collect_sorted_rows(idle.idle_sum_alerts(trips_df), "window_start", "message")
    )
    assert alerts[at("10:30")] == "ALERT TIME IDLE BIGGER THAN 10 MINUTES: 101"


def test_empty_taxis_excludes_wait_of_exactly_15_minutes(spark):
    assert collect_sorted_rows(
        profit.empty_taxis(create_trips_df(spark, FIVE_TRIPS)), "seq"
    ) == [(3,), (5,)]


def test_profitability_joins_rows_less_than_15_minutes_apart(spark):
    target_cell = (10, 10)
    other_cell_fields = {"start": (50, 50), "trip_time_in_secs": 901.0}
    trips = [
        make_trip("10:00", start=target_cell, fare_amount=8.0),
        make_trip("10:10", start=target_cell, fare_amount=18.0),
        *(
            make_trip("09:00", end=target_cell, medallion=taxi, **other_cell_fields)
            for taxi in "BC"
        ),
        make_trip("10:12", medallion="B", **other_cell_fields),
        make_trip("10:15", medallion="C", **other_cell_fields),
    ]
    result = profit.area_profitability(create_trips_df(spark, trips))
    expected = [(1, 5, 10.0), (2, 5, 15.0), (2, 6, 7.5)]
    assert (
        collect_sorted_rows(result, "profit_seq", "empty_seq", "profitability")
        == expected
    )
    views = ("gridded_trips", "profit_rows", "empty_rows")
    assert [spark.table(name).count() for name in views] == [6, 2, 2]


def test_any_later_trip_from_dropoff_cell_counts_as_rehire(spark):
    trips = [
        make_trip("10:00", end=(1, 1)),
        make_trip("10:05", end=(2, 2)),
        make_trip("10:14:59", start=(1, 1), end=(3, 3)),
        make_trip("10:20", start=(2, 2), end=(4, 4)),
        make_trip("10:35", medallion="B"),
    ]
    assert collect_sorted_rows(
        supply.unrehired_taxis(create_trips_df(spark, trips)), "seq"
    ) == [(2,), (3,)]


def test_congestion_chains_skip_trips_but_never_backtrack(spark):
    durations_by_taxi = {
        "A": [300, 100, 400, 200, 500, 600],
        "B": [100, 900, 200, 300, 400],
        "C": [100] * 4,
    }
    trips = [
        make_trip(medallion=taxi, trip_time_in_secs=float(seconds))
        for taxi, durations in durations_by_taxi.items()
        for seconds in durations
    ]
    chains_df = congestion.congested_cells(create_trips_df(spark, trips))
    assert collect_sorted_rows(chains_df, "first_seq", "last_seq") == [(1, 6), (2, 6)]


def test_congestion_chains_respect_time_limit(spark):
    times = ["10:00", "10:01", "10:30", "10:45", "11:00", "11:00"]
    trips_df = create_trips_df(
        spark, [make_trip(t, trip_time_in_secs=float(n)) for n, t in enumerate(times)]
    )
    chains_df = congestion.congested_cells(
        trips_df, length=5, within=timedelta(hours=1)
    )
    assert collect_sorted_rows(chains_df, "first_seq", "last_seq") == [(2, 6)]


def test_tip_running_max_running_total_and_route_max(spark):
    trips_df = create_trips_df(
        spark, [make_trip(tip_amount=tip) for tip in (2.0, 5.0, 1.0)]
    )
    assert collect_column(tips.cell_tip_records(trips_df), "max_tip") == [2, 5, 5]
    assert collect_column(tips.route_tip_totals(trips_df), "tips") == [2, 7, 8]
    assert collect_sorted_rows(tips.route_tip_max(trips_df), "max_tip") == [(5,)]


def test_daily_tips_supports_window_start_offset(spark):
    trips_df = create_trips_df(
        spark,
        [make_trip("23:00"), make_trip(at("03:59", 2)), make_trip(at("04:00", 2))],
    )
    assert collect_sorted_rows(
        tips.daily_tips(trips_df, timedelta(hours=4)), "window_start", "tips"
    ) == [
        (at("04:00"), 4.0),
        (at("04:00", 2), 2.0),
    ]


def test_top_routes_prunes_columns_and_pushes_down_filters_and_limit(
    spark, tables, capsys
):
    history.top_routes(spark, str(tables / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    lines_by_label = {line.split(":")[0]: line for line in plan.splitlines()}
    assert "GreaterThanOrEqual(pickup_longitude" in lines_by_label["PushedFilters"]
    assert "medallion" not in lines_by_label["ReadSchema"]
    assert "partial_count" in plan and "row_number(), 10, Partial" in plan
