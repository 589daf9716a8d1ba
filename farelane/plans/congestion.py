"""Congestion reports: chains of increasingly long trips, and trips far slower than the route median.

A trip's successor is the same taxi's next trip with a strictly greater duration. Trips in between
are skipped and there is no backtracking, so 100, 900, 200, 300, 400 contains no chain of four.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.grid import ROUTE_COLUMNS, START_CELL_COLUMNS, map_trips_to_grid
from farelane.functions.numbers import all_finite, all_not_null
from farelane.functions.times import to_micros
from farelane.operators.chains import (
    find_next_above_threshold,
    build_next_greater_chains,
)
from farelane.operators.joins import lookup_join
from farelane.operators.quantiles import compute_median_bounds
from farelane.operators.ranking import RANK, descending_key, top_k
from farelane.schema import DURATION, EVENT_ORDER, EVENT_TIME, TAXI

DEFAULT_CHAIN_LENGTH = 4


def select_chain_trips(trips: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Select the taxi, duration, pickup cell and `required_cols`, dropping incomplete trips."""
    valid_trips = map_trips_to_grid(
        trips.filter(all_not_null(*TAXI, *required_cols) & all_finite(DURATION))
    )
    return valid_trips.select(*required_cols, *TAXI, DURATION, *START_CELL_COLUMNS)


def with_last_seq(
    valid_trips: DataFrame, order: Sequence[str], length: int
) -> DataFrame:
    """Add each trip's `chain` of up to `length` trips, and `last_seq` if the chain is complete."""
    chains = build_next_greater_chains(
        valid_trips, TAXI, order, DURATION, "seq", length
    )
    return chains.select(
        *valid_trips.columns, "chain", F.get("chain", length - 1).alias("last_seq")
    )


def with_expiry(
    valid_trips: DataFrame, order: Sequence[str], within: timedelta
) -> DataFrame:
    """Add `expiry`: the `seq` of the taxi's next trip ending at least `within` after this one."""
    with_end_time = valid_trips.withColumn("_ended", F.unix_micros(EVENT_TIME))
    deadline_micros = F.col("_ended") + (to_micros(within) - 1)
    result = find_next_above_threshold(
        with_end_time, TAXI, order, "_ended", deadline_micros, "seq", "expiry"
    )
    return result.drop("_ended")


def select_completed_chains(chains: DataFrame) -> DataFrame:
    """Return the report rows for completed chains, i.e. those with a non-null `last_seq`."""
    return chains.filter(all_not_null("last_seq")).selectExpr(
        "seq AS first_seq", "last_seq", *START_CELL_COLUMNS
    )


def congested_cells(
    trips: DataFrame,
    length: int = DEFAULT_CHAIN_LENGTH,
    within: timedelta | None = None,
) -> DataFrame:
    """Return the pickup cell of each trip that starts a chain of `length` increasingly long trips.

    If `within` is set, the chain's last trip must end less than `within` after its first.
    """
    valid_trips = select_chain_trips(trips, EVENT_ORDER)
    chains = with_last_seq(valid_trips, EVENT_ORDER, length)
    if within is not None:
        end_times = valid_trips.selectExpr("seq AS last_seq", f"{EVENT_TIME} AS ended")
        chains = chains.join(end_times, "last_seq").filter(
            F.col("ended") < F.col(EVENT_TIME) + within
        )
    return select_completed_chains(chains)


def rising_chain_lengths(trips: DataFrame) -> DataFrame:
    """Return the full length and last trip of the chain starting at each trip."""
    chains = build_next_greater_chains(
        select_chain_trips(trips, EVENT_ORDER), TAXI, EVENT_ORDER, DURATION, "seq", 1
    )
    return chains.selectExpr(
        "seq", "CAST(chain_length AS INT)", "chain_end AS last_seq"
    )


def congestion_hotspots(
    trips: DataFrame, k: int = 10, length: int = DEFAULT_CHAIN_LENGTH
) -> DataFrame:
    """Return the `k` pickup cells where the most chains start, for each hour of the day."""
    cell_counts = (
        with_last_seq(select_chain_trips(trips, EVENT_ORDER), EVENT_ORDER, length)
        .groupBy(F.hour(EVENT_TIME).alias("hour_of_day"), *START_CELL_COLUMNS)
        .agg(F.count("*").alias("n_trips"), F.count("last_seq").alias("n_chains"))
        .filter("n_chains > 0")
    )
    return top_k(
        cell_counts,
        ["hour_of_day"],
        [descending_key("n_chains"), *START_CELL_COLUMNS],
        k,
    ).selectExpr(
        "hour_of_day",
        RANK,
        *START_CELL_COLUMNS,
        "n_trips",
        "n_chains",
        "n_chains / n_trips AS chain_share",
    )


def slow_trips(trips: DataFrame, factor: float = 2.0, min_trips: int = 5) -> DataFrame:
    """Return trips taking over `factor` times the median on routes with at least `min_trips`."""
    valid_trips = map_trips_to_grid(
        trips.filter(all_finite(DURATION) & (F.col(DURATION) > 0))
    )
    valid_trips = valid_trips.select("seq", *ROUTE_COLUMNS, DURATION)
    route_medians = (
        compute_median_bounds(valid_trips, ROUTE_COLUMNS, DURATION)
        .filter(F.col("n") >= min_trips)
        .selectExpr(
            *ROUTE_COLUMNS, "n AS n_trips", "lower / 2 + upper / 2 AS median_secs"
        )
    )
    return (
        lookup_join(valid_trips, route_medians, ROUTE_COLUMNS, matches="n_trips")
        .filter(F.col(DURATION) > factor * F.col("median_secs"))
        .selectExpr(
            "seq",
            *ROUTE_COLUMNS,
            "n_trips",
            "median_secs",
            f"{DURATION} / median_secs slowdown",
        )
    )
