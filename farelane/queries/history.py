"""Batch reports over historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.plans import (
    congestion,
    estimates,
    forecast,
    idle,
    network,
    profit,
    quality,
    routes,
    supply,
    tips,
)
from farelane.plans.custom import TIPS_BY_WAIT
from farelane.sources.tables import read_lines, read_messages, read_trips


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent routes per 30-minute window."""
    return routes.top_routes(read_trips(spark, data_dir))


def top_routes_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent routes per 30-minute window, sliding every five minutes."""
    return routes.top_routes_hopping(read_trips(spark, data_dir))


def top_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that entered, left or changed rank in the half-hourly top ten."""
    return routes.top_route_changes(read_trips(spark, data_dir))


def route_counts_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, count trips on its route in the trailing 30 minutes."""
    return routes.route_counts_trailing(read_trips(spark, data_dir))


def route_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trips with the highest trailing 30-minute route counts."""
    return routes.route_leaderboard(read_trips(spark, data_dir))


def area_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean revenue of short trips from each 250 m cell."""
    return profit.area_profit(read_trips(spark, data_dir))


def empty_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxis that were recently empty for over 15 minutes in each 250 m cell."""
    return profit.empty_taxis(read_trips(spark, data_dir))


def area_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each 250 m cell's mean revenue divided by its empty taxi count."""
    return profit.area_profitability(read_trips(spark, data_dir))


def top_profitable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten 250 m cells by revenue per empty taxi in each 30-minute window."""
    return profit.top_profitable_areas(read_trips(spark, data_dir))


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the idle time between each taxi's consecutive trips."""
    return idle.idle_gaps(read_trips(spark, data_dir))


def idle_mean_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each point at which the fleet's running mean wait exceeds 15 minutes."""
    return idle.idle_mean_alerts(read_trips(spark, data_dir))


def idle_sum_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows with at least ten minutes of total fleet idle time."""
    return idle.idle_sum_alerts(read_trips(spark, data_dir))


def idle_sum_alerts_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return idle alerts per one-hour sliding window, using only gaps between consecutive trips."""
    return idle.idle_sum_alerts(read_trips(spark, data_dir), consecutive_only=True)


def idle_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which the fleet's one-hour mean wait stayed above 15 minutes."""
    return idle.idle_alert_episodes(read_trips(spark, data_dir))


def trip_pairs_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, summarize the trips the same taxi completes within the next hour."""
    return idle.trip_pairs_within(read_trips(spark, data_dir))


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's working shifts with their idle time and revenue."""
    return idle.taxi_shifts(read_trips(spark, data_dir))


def unrehired_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drop-offs after which the taxi reported no trip from that 250 m cell for 15 minutes."""
    return supply.unrehired_taxis(read_trips(spark, data_dir))


def empty_taxi_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty taxis per 250 m cell at 15-minute intervals."""
    return supply.empty_taxi_snapshots(read_trips(spark, data_dir))


def best_cells_to_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten 250 m cells by median revenue per empty taxi at 15-minute intervals."""
    return supply.best_cells_to_wait(read_trips(spark, data_dir))


def empty_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize taxi moves from drop-off cell to next pickup cell, with their mean idle time."""
    return supply.empty_moves(read_trips(spark, data_dir))


def cell_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups and drop-offs per cell and half hour to show taxi surpluses and shortages."""
    return supply.cell_flow_balance(read_trips(spark, data_dir))


def pickups_near_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each drop-off, count other taxis' pickups in the same cell within 15 minutes."""
    return supply.pickups_near_dropoffs(read_trips(spark, data_dir))


def congested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup cells where a taxi began a chain of four trips of increasing duration."""
    return congestion.congested_cells(read_trips(spark, data_dir))


def congestion_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cells per hour of day where the most increasing-duration trip chains begin."""
    return congestion.congestion_hotspots(read_trips(spark, data_dir))


def rising_chain_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of the increasing-duration chain starting at each trip."""
    return congestion.rising_chain_lengths(read_trips(spark, data_dir))


def slow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that took more than twice their route's median duration."""
    return congestion.slow_trips(read_trips(spark, data_dir))


def daily_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi's total tips per day."""
    return tips.daily_tips(read_trips(spark, data_dir))


def best_daily_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's best-tipped taxi and the highest daily taxi total through that day."""
    return tips.best_daily_tips(read_trips(spark, data_dir))


def best_tipped_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxi with the highest tip total in each 30-minute window."""
    return tips.best_tipped_taxi(read_trips(spark, data_dir))


def cell_tip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, compute the running maximum tip in its pickup cell."""
    return tips.cell_tip_records(read_trips(spark, data_dir))


def top_tip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup cells by running maximum tip as of the end of each day."""
    return tips.top_tip_cells(read_trips(spark, data_dir))


def route_tip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, compute the running total of tips on its route."""
    return tips.route_tip_totals(read_trips(spark, data_dir))


def route_tip_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum tip per route and five-minute window."""
    return tips.route_tip_max(read_trips(spark, data_dir))


def tip_hall_of_fame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes by their all-time maximum tip."""
    return tips.tip_hall_of_fame(read_trips(spark, data_dir))


def tip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the tip of every 15th trip using a regression over the trailing 25,000 trips."""
    return forecast.tip_forecast(read_trips(spark, data_dir))


def rolling_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling tip regression's coefficients and standard error at each refit."""
    return forecast.rolling_tip_model(read_trips(spark, data_dir))


def tip_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rolling tip regression's out-of-sample accuracy per day."""
    return forecast.tip_forecast_backtest(read_trips(spark, data_dir))


def unusual_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tips more than four standard errors from the rolling regression's prediction."""
    return forecast.unusual_tips(read_trips(spark, data_dir))


def tip_models_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate tip regression for each pickup cell."""
    return forecast.tip_models_per_cell(read_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's centrality in the passenger flow graph."""
    return network.cell_flow_rank(read_trips(spark, data_dir))


def cell_earning_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected revenue over the next ten fares, starting from each cell."""
    return network.cell_earning_outlook(read_trips(spark, data_dir))


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest pickup cell to each reachable cell."""
    return network.fastest_times_from_hub(read_trips(spark, data_dir))


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group busy 250 m cells into contiguous pickup regions."""
    return network.pickup_hotspot_regions(read_trips(spark, data_dir))


def approx_cell_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct taxis per pickup cell and day."""
    return estimates.approx_cell_taxis(read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all trips, with approximate counts."""
    return estimates.approx_frequent_routes(read_trips(spark, data_dir))


def approx_idle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of wait time between fares, by hour of day."""
    return estimates.approx_idle_quantiles(read_trips(spark, data_dir))


def trip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and drop-off cells on both grids, with bounds check results."""
    return quality.trip_cells(read_trips(spark, data_dir))


def trip_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete, implausible and duplicate records per day."""
    return quality.trip_quality_daily(read_trips(spark, data_dir))


def unsummable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare or tip is missing, non-finite or too large to sum exactly."""
    return quality.unsummable_amounts(read_trips(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips exceeding each of several lateness thresholds, to help choose a watermark."""
    return quality.lateness_profile(read_trips(spark, data_dir))


def shared_medallions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medallions whose frequent trip overlaps indicate that several meters share them."""
    return quality.shared_medallions(read_trips(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered messages, offset gaps, invalid payloads and lag per partition and hour."""
    return quality.feed_health(read_messages(spark, data_dir))


def reconcile_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each archive file, report lines delivered to the topic zero, one or multiple times."""
    return quality.reconcile_replay(
        read_lines(spark, data_dir), read_messages(spark, data_dir)
    )


def custom_trip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example report built from custom functions, showing which waits led to top tips."""
    return TIPS_BY_WAIT.over_history(read_trips(spark, data_dir))
