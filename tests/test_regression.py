"""Compare the tip regressions with NumPy's least-squares solver."""

import math
from datetime import timedelta

import numpy as np
import pytest

from farelane import schema
from farelane.models import tip_amount
from farelane.plans import forecast
from farelane.plans.forecast import MODEL_COLUMNS, PREDICTORS, TARGET, RollingFitConfig
from farelane.queries import history
from farelane.streaming.forecast import TipForecast
from tests.compare import collect_column, connect_duckdb, collect_sorted_rows
from tests.made_up import (
    at,
    create_df,
    add_sequence_numbers,
    make_trip,
    create_trips_df,
)

# Two-sided 95% critical values of Student's t, by degrees of freedom.
CRITICAL_T = {11: 2.200985, 26: 2.055529, 36: 2.028094}
SHORT_ROLLING_FIT = RollingFitConfig(every=15, last=40)


def generate_samples(n_rows: int, seed: int = 0) -> np.ndarray:
    """Generate random rows of duration, distance, fare and tip."""
    rng = np.random.default_rng(seed)
    x = rng.uniform([60, 0, 3], [2000, 10, 50], (n_rows, 3))
    return np.column_stack([x, 0.4 + x @ [0.0004, 0.05, 0.1] + rng.normal(size=n_rows)])


def to_trips(rows: np.ndarray, **fields) -> list[dict]:
    return [
        make_trip(at("20:00") + timedelta(minutes=5 * (n // 2)), **fields)
        | dict(zip((*PREDICTORS, TARGET), row.tolist()))
        for n, row in enumerate(rows)
    ]


def build_design_matrix(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[:, :3]])


def least_squares(rows: np.ndarray) -> tuple[np.ndarray, float]:
    betas, sse, *_ = np.linalg.lstsq(build_design_matrix(rows), rows[:, 3])
    return betas, math.sqrt(sse[0] / (len(rows) - 4))


def model_of(rows: np.ndarray):
    betas, stderr = least_squares(rows)
    return pytest.approx((*betas, stderr), rel=1e-7, abs=1e-10)


def forecast_of(rows: np.ndarray) -> float:
    x, (betas, stderr) = build_design_matrix(rows), least_squares(rows)
    beta_stderrs = stderr * np.sqrt(np.diag(np.linalg.inv(x.T @ x)))
    return (
        x[-1]
        @ np.where(abs(betas) >= CRITICAL_T[len(rows) - 4] * beta_stderrs, betas, 0)
        + stderr
    )


def windows(
    rows: np.ndarray, rolling: RollingFitConfig = SHORT_ROLLING_FIT
) -> list[np.ndarray]:
    window_ends = range(rolling.every, len(rows) + 1, rolling.every)
    return [rows[max(0, end - rolling.last) : end] for end in window_ends]


@pytest.mark.parametrize(
    "rolling", [SHORT_ROLLING_FIT, RollingFitConfig(10, 30), RollingFitConfig(17, 8)]
)
def test_rolling_fits(spark, rolling):
    rows = generate_samples(200)
    fits = collect_sorted_rows(
        forecast.rolling_tip_model(create_trips_df(spark, to_trips(rows)), rolling)
    )
    assert [fit[1] for fit in fits] == list(map(len, windows(rows, rolling)))
    assert [fit[2:] for fit in fits] == list(map(model_of, windows(rows, rolling)))


def test_full_size_windows_on_sample_tables(spark, tables):
    columns = (*PREDICTORS, TARGET)
    valid_trips = connect_duckdb(tables / "sf0.01").sql(
        f"SELECT {', '.join(columns)} FROM trips WHERE dropoff_datetime IS NOT NULL"
        f" AND isfinite({' + '.join(columns)}) ORDER BY dropoff_datetime, seq"
    )
    expected_windows = windows(np.array(valid_trips.fetchall()), RollingFitConfig())
    fits = collect_sorted_rows(
        history.rolling_tip_model(spark, str(tables / "sf0.01")),
        "stderr",
        *MODEL_COLUMNS,
    )
    assert len(expected_windows[-1]) == 25_000
    expected_fits = sorted(map(least_squares, expected_windows), key=lambda fit: fit[1])
    assert np.allclose(
        [fit[1:] for fit in fits],
        [(*betas, stderr) for betas, stderr in expected_fits],
        1e-7,
        1e-10,
    )


def test_forecasts_skip_invalid_trips_and_drop_insignificant_coefficients(
    spark, any_slicing
):
    rows = generate_samples(200)
    invalid_trips = [
        make_trip(tip_amount=math.nan),
        make_trip(fare_amount=None),
        make_trip(dropoff_datetime=None),
    ]
    result = forecast.tip_forecast(
        create_trips_df(spark, invalid_trips + to_trips(rows)), SHORT_ROLLING_FIT
    )
    assert collect_column(result, "forecast") == pytest.approx(
        list(map(forecast_of, windows(rows)))
    )


def test_outlier_does_not_affect_fits_after_leaving_window(spark):
    rows = generate_samples(120)
    rows[2] = [1e18, 1e150, -1e15, 1e200]
    fits = collect_sorted_rows(
        forecast.rolling_tip_model(
            create_trips_df(spark, to_trips(rows)), SHORT_ROLLING_FIT
        )
    )
    assert [fit[2:] for fit in fits[2:]] == list(map(model_of, windows(rows)[2:]))


def test_forecast_is_exact_for_perfect_fit_and_null_for_constant_fare(spark):
    rows = generate_samples(90)
    rows[45:, 2] = 7.3
    rows[:, 3] = 1 + rows[:, :3] @ [0.001, 0.5, 0.1]
    result = forecast.tip_forecast(
        create_trips_df(spark, to_trips(rows)), SHORT_ROLLING_FIT
    )
    assert collect_column(result, "forecast") == pytest.approx(
        [*rows[14:75:15, 3], None]
    )


def test_unadjusted_forecasts_equal_fitted_values(spark):
    rows = generate_samples(60)
    unadjusted_config = RollingFitConfig(15, 40, confidence=None, add_stderr=False)
    result = forecast.tip_forecast(
        create_trips_df(spark, to_trips(rows)), unadjusted_config
    )
    fitted = [
        build_design_matrix(window)[-1] @ least_squares(window)[0]
        for window in windows(rows)
    ]
    assert collect_column(result, "forecast") == pytest.approx(fitted)


def test_backtest_scores_only_out_of_sample_trips(spark):
    rows = generate_samples(130)
    trips = to_trips(rows)
    fits = list(map(least_squares, windows(rows)))
    errors_by_day = {}
    for n in range(15, len(rows)):
        betas, stderr = fits[n // 15 - 1]
        error = build_design_matrix(rows)[n] @ betas - rows[n, 3]
        errors_by_day.setdefault(trips[n]["dropoff_datetime"].date(), []).append(
            (error, error + stderr)
        )
    result = collect_sorted_rows(
        forecast.tip_forecast_backtest(create_trips_df(spark, trips), SHORT_ROLLING_FIT)
    )
    assert [row[0] for row in result] == list(errors_by_day) and len(errors_by_day) == 2
    for row, errors in zip(result, errors_by_day.values()):
        abs_errors, adjusted_abs_errors = np.abs(errors).T
        expected = (
            len(abs_errors),
            abs_errors.mean(),
            np.sqrt((abs_errors**2).mean()),
            adjusted_abs_errors.mean(),
        )
        assert row[1:] == pytest.approx(expected)


def test_unusual_tips_are_detected_using_previous_fit(spark):
    rows = generate_samples(130)
    rows[[3, 59, 120], 3] += 40
    fits = list(map(least_squares, windows(rows)))
    expected = [
        n + 1
        for n in range(15, len(rows))
        for betas, stderr in [fits[n // 15 - 1]]
        if abs(build_design_matrix(rows)[n] @ betas - rows[n, 3]) > 4 * stderr
    ]
    result = forecast.unusual_tips(
        create_trips_df(spark, to_trips(rows)), rolling=SHORT_ROLLING_FIT
    )
    assert [seq for seq, in collect_sorted_rows(result, "seq")] == expected == [60, 121]


def test_models_per_cell(spark):
    full_rank = generate_samples(30, 1)
    constant = generate_samples(30, 2)
    collinear = generate_samples(30, 3)
    constant[:, 2] = 52.1
    collinear[:, 2] = 2.5 + 2.7 * collinear[:, 1]
    cells = enumerate([full_rank, constant, collinear, generate_samples(14)], 1)
    trips = [record for x, rows in cells for record in to_trips(rows, start=(x, 1))]
    fits = collect_sorted_rows(
        forecast.tip_models_per_cell(create_trips_df(spark, trips))
    )
    assert [fit[3:] for fit in fits] == [model_of(full_rank), (None,) * 5, (None,) * 5]


def test_scoring_uses_latest_saved_model(spark, folder):
    training_rows = generate_samples(50)
    holdout_rows = generate_samples(3, 1)
    holdout_rows[0, 3] = math.inf
    holdout_df = create_trips_df(spark, to_trips(holdout_rows))
    tip_amount.train(
        create_trips_df(spark, [*to_trips(training_rows), make_trip(tip_amount=None)]),
        folder.path,
    )
    result = tip_amount.score(holdout_df, folder.path)
    expected = build_design_matrix(holdout_rows) @ least_squares(training_rows)[0]
    assert collect_column(result, "predicted_tip") == pytest.approx(expected)
    assert collect_column(result, "actual_tip") == [None, *holdout_rows[1:, 3]]
    tip_amount.train(create_trips_df(spark, to_trips(training_rows[:3])), folder.path)
    assert (
        collect_column(tip_amount.score(holdout_df, folder.path), "predicted_tip")
        == [None] * 3
    )


def test_streaming_forecast_preserves_count_and_window_across_restarts(spark, folder):
    rows = generate_samples(130)
    trips = add_sequence_numbers(to_trips(rows, dropoff_datetime=None))
    for batch_id, (start, stop) in enumerate([(0, 7), (7, 59), (59, 60), (60, 130)]):
        job = TipForecast(folder, SHORT_ROLLING_FIT)
        job.process(
            job.prepare(create_df(spark, trips[start:stop], schema.TRIPS)), batch_id
        )
    expected = list(map(forecast_of, windows(rows)))
    assert collect_column(job.result(), "forecast") == pytest.approx(expected)
    assert set(collect_sorted_rows(job.forecasts.read(), "label")) == {
        ("Tip forecast:",)
    }
