"""Evaluate trained models on held-out trips."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.models import demand, stands, tip_chance, trip_duration
from farelane.queries import learned, sql
from farelane.sources.tables import read_trips
from tests.compare import collect_column, connect_duckdb, collect_sorted_rows
from tests.made_up import make_trip, create_trips_df

TRAINING_CUTOFF_SQL = f"TIMESTAMP '{learned.TRAINING_ENDS:%Y-%m-%d}'"


@pytest.fixture
def data_dir(tables) -> str:
    return str(tables / "sf0.01")


def test_tip_chance_beats_base_rate_baseline(spark, data_dir):
    base_rate, n_holdout = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT avg((tip_amount > 0)::INT) FILTER (dropoff_datetime < {TRAINING_CUTOFF_SQL}),"
            f" count(*) FILTER (dropoff_datetime >= {TRAINING_CUTOFF_SQL}) FROM trips"
            " WHERE isfinite(tip_amount + trip_time_in_secs + trip_distance + fare_amount)"
        )
        .fetchall()[0]
    )
    _, labels, probabilities = np.array(
        collect_sorted_rows(learned.tip_chance_model(spark, data_dir))
    ).T
    assert (
        len(probabilities) == n_holdout
        and 0 <= probabilities.min()
        and probabilities.max() <= 1
    )
    assert np.mean((probabilities - labels) ** 2) <= 0.95 * np.mean(
        (base_rate - labels) ** 2
    )


def test_tip_chance_scores_anomalous_trips_without_label_leakage(spark, folder):
    training_trips = [make_trip(), make_trip(tip_amount=0.0, fare_amount=3.0)]
    tip_chance.train(create_trips_df(spark, training_trips), folder.path)
    anomalies = [
        make_trip(pickup_longitude=None),
        make_trip(fare_amount=1e300),
        make_trip(trip_time_in_secs=-5.0),
    ]
    scored_df = tip_chance.score(
        create_trips_df(spark, [make_trip(), make_trip(tip_amount=0.0), *anomalies]),
        folder.path,
    )
    probabilities = collect_column(scored_df, "tip_chance")
    assert len(probabilities) == 5 and all(
        0 <= probability <= 1 for probability in probabilities
    )
    assert probabilities[0] == probabilities[1]


def test_trip_duration_beats_median_baseline(spark, data_dir):
    median, n_holdout = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT median(trip_time_in_secs) FILTER (pickup_datetime < {TRAINING_CUTOFF_SQL}),"
            f" count(*) FILTER (pickup_datetime >= {TRAINING_CUTOFF_SQL})"
            f" FROM ({sql.load_sql('coarse_trips')}) WHERE trip_time_in_secs > 0"
        )
        .fetchall()[0]
    )
    _, actual, predicted = np.array(
        collect_sorted_rows(learned.trip_duration_model(spark, data_dir))
    ).T
    assert len(predicted) == n_holdout and predicted.min() > 0
    assert np.abs(predicted - actual).mean() <= 0.5 * np.abs(median - actual).mean()


def test_trip_duration_trains_on_single_valid_trip(spark, folder):
    trip_duration.train(
        create_trips_df(spark, [make_trip(), make_trip(trip_time_in_secs=0.0)]),
        folder.path,
    )
    scored_df = trip_duration.score(
        create_trips_df(spark, [make_trip(start=(1, 1), end=(1, 1))]), folder.path
    )
    assert collect_column(scored_df, "predicted_secs") == pytest.approx([600])


@pytest.mark.parametrize("model", [tip_chance, trip_duration])
def test_empty_training_set_yields_null_predictions(spark, folder, model):
    model.train(create_trips_df(spark, []), folder.path)
    scored_df = model.score(create_trips_df(spark, [make_trip()]), folder.path)
    assert [row[-1] for row in collect_sorted_rows(scored_df)] == [None]


def test_demand_forecast_beats_hourly_mean_baseline(spark, data_dir):
    pickups_pdf = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT x0, y0, date_trunc('hour', pickup_datetime) AS hour, hour < {TRAINING_CUTOFF_SQL} AS trains"
            f" FROM ({sql.load_sql('coarse_indexes')})"
            " WHERE x0 BETWEEN 1 AND 300 AND y0 BETWEEN 1 AND 300"
            f" AND hour >= {TRAINING_CUTOFF_SQL} - INTERVAL 14 DAY"
        )
        .df()
    )
    training_pdf = pickups_pdf[pickups_pdf["trains"]]
    hourly_means = (
        training_pdf.groupby(["x0", "y0", training_pdf["hour"].dt.hour]).size() / 14
    ).to_dict()
    actual = pickups_pdf.groupby(["x0", "y0", "hour"]).size().to_dict()
    result = collect_sorted_rows(learned.cell_demand_forecast(spark, data_dir))
    assert (
        len(result) == 168 * (training_pdf.groupby(["x0", "y0"]).size() >= 50).sum() > 0
    )
    assert all(row[3] == actual.get(row[:3], 0) and row[4] >= 0 for row in result)
    baseline_sse = sum(
        (hourly_means.get((x, y, hour.hour), 0) - n) ** 2 for x, y, hour, n, _ in result
    )
    assert sum((forecast - n) ** 2 for *_, n, forecast in result) <= baseline_sse


def test_demand_forecast_does_not_leak_future_data(spark, data_dir):
    trips_df = read_trips(spark, data_dir)
    cutoff = learned.TRAINING_ENDS
    with_future, without_future = (
        collect_sorted_rows(
            demand.cell_demand_forecast(input_df, cutoff).drop("actual_pickups")
        )
        for input_df in (trips_df, trips_df.filter(F.col("pickup_datetime") < cutoff))
    )
    assert with_future == without_future


def test_stand_clusters_are_compact_and_converged(spark, data_dir):
    points = connect_duckdb(data_dir).sql(
        "SELECT (pickup_longitude + 74.913585e0) / 0.005986e0 + 1,"
        " (41.474937e0 - pickup_latitude) / 0.004491556e0 + 1"
        f" FROM ({sql.load_sql('coarse_trips')})"
    )
    points = np.array(points.fetchall())
    result = np.array(collect_sorted_rows(learned.taxi_stand_clusters(spark, data_dir)))
    ids = result[:, 0]
    centroids = result[:, 1:3]
    counts = result[:, 3]
    cluster_sse = result[:, 4]
    assert ids.tolist() == list(range(1, 21)) and centroids.tolist() == sorted(
        centroids.tolist()
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert counts.tolist() == np.bincount(assignments).tolist()
    assert cluster_sse == pytest.approx(
        np.bincount(assignments, squared_distances.min(axis=1))
    )
    assert cluster_sse.sum() <= 0.12 * points.var(axis=0).sum() * len(points)
    next_iteration_sse = sum(
        points[assignments == n].var(axis=0).sum() * counts[n] for n in range(20)
    )
    assert next_iteration_sse >= 0.99 * cluster_sse.sum()


@pytest.mark.parametrize("n_points", [0, 3, 21])
def test_stand_clusters_handle_few_closely_spaced_points(spark, n_points):
    trips = [make_trip(pickup_longitude=-73.99 + n * 1e-6) for n in range(n_points)] * 2
    trips.append(make_trip(pickup_latitude=math.nan))
    result = stands.taxi_stand_clusters(create_trips_df(spark, trips))
    counts = collect_column(result, "n_pickups", by="stand_id")
    assert (
        len(counts) == min(n_points, 20) and sum(counts) == 2 * n_points and all(counts)
    )
