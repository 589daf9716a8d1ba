"""Test that approximate queries stay within their error bounds relative to exact results."""

import math

import pytest

from farelane.plans import estimates
from farelane.queries import history, live, sql, stored
from tests.compare import connect_duckdb, collect_sorted_rows
from tests.made_up import make_trip, create_trips_df


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, tables, awkward_tables) -> str:
    return str(tables / "sf0.1") if request.param == "sample" else awkward_tables


def query_exact_results(
    data_dir: str, select: str, source: str, where: str = "true"
) -> list[tuple]:
    subquery = sql.load_sql(source)
    query = f"SELECT {select} FROM ({subquery}) WHERE {where} GROUP BY ALL ORDER BY ALL"
    return connect_duckdb(data_dir).sql(query).fetchall()


def is_near_quantile(
    estimate: float, sorted_values: list, q: float, rank_error: float
) -> bool:
    n = len(sorted_values)
    min_rank = max(math.floor((q - rank_error) * n), 1)
    max_rank = min(math.ceil((q + rank_error) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_distinct_taxis_per_cell(spark, data_dir):
    select = "dropoff_datetime::DATE, x0, y0, count(*), count(DISTINCT medallion)"
    expected = query_exact_results(
        data_dir, select, "coarse_trips", "dropoff_datetime IS NOT NULL"
    )
    result = collect_sorted_rows(history.approx_cell_taxis(spark, data_dir))
    assert [row[:4] for row in result] == [row[:4] for row in expected]
    assert [row[4] for row in result] == pytest.approx(
        [row[4] for row in expected], rel=0.05
    )


def test_approx_frequent_routes(spark, data_dir):
    expected = {
        row[:4]: row[4]
        for row in query_exact_results(
            data_dir, "x0, y0, x1, y1, count(*)", "coarse_trips"
        )
    }
    n_trips = sum(expected.values())
    result = {
        row[:4]: row[4:]
        for row in collect_sorted_rows(history.approx_frequent_routes(spark, data_dir))
    }
    assert (
        set(result)
        >= {route for route, count in expected.items() if count >= 0.001 * n_trips}
        != set()
    )
    for route, (estimate, total) in result.items():
        assert total == n_trips and expected[route] >= 0.0005 * n_trips
        assert abs(estimate - expected[route]) <= 0.0005 * n_trips


def test_approx_frequent_routes_is_empty_without_in_grid_trips(spark):
    assert (
        estimates.approx_frequent_routes(
            create_trips_df(spark, [make_trip(end=(0, 0))])
        ).count()
        == 0
    )


def test_approx_daily_weekly_and_cumulative_distinct_routes(spark, data_dir):
    select = "dropoff_datetime::DATE, list(route::VARCHAR)"
    routes_by_day = dict(
        query_exact_results(
            data_dir, select, "coarse_trips", "dropoff_datetime IS NOT NULL"
        )
    )
    result = collect_sorted_rows(stored.approx_weekly_routes(spark, data_dir))
    assert [row[:2] for row in result] == [
        (day, len(routes)) for day, routes in routes_by_day.items()
    ]
    for day, _, *estimated in result:
        windows = (
            [d for d in routes_by_day if 0 <= (day - d).days < n_days]
            for n_days in (1, 7, math.inf)
        )
        expected = [
            len({route for d in window for route in routes_by_day[d]})
            for window in windows
        ]
        assert estimated == pytest.approx(expected, rel=0.05)


def test_streaming_approx_median_revenue(spark, tables, few_partitions):
    data_dir = str(tables / "sf0.01")
    select = "dropoff_datetime::DATE, x0, y0, list(short_takings / 100 ORDER BY short_takings)"
    where = "dropoff_datetime IS NOT NULL AND short_takings IS NOT NULL"
    expected = query_exact_results(data_dir, select, "fine_trips", where)
    result = collect_sorted_rows(live.live_approx_median_takings(spark, data_dir))
    assert [row[:4] for row in result] == [(*row[:3], len(row[3])) for row in expected]
    assert all(
        is_near_quantile(row[4], expected_row[3], 0.5, 0.01)
        for row, expected_row in zip(result, expected)
    )
