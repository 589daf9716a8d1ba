"""State that lets ordered batch operators continue across micro-batches.

Each key's state row is prepended to its new rows. Its order columns are null, so it sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions.times import DAY, floor_time, to_micros
from farelane.operators.arrival import with_trailing_sum_by_arrival
from farelane.operators.running import MergeableAggregate, previous, running
from farelane.schema import ARRIVAL_ORDER, EVENT_TIME
from farelane.scratch import materialize
from farelane.sinks.tables import (
    REMOVED,
    AppendTable,
    ChangeLog,
    PeriodTable,
    collect_days,
    is_in_periods,
    collect_periods,
)
from farelane.streaming.job import Batch

MAX_PERIODS_PER_BATCH = 128


class KeyedState:
    """Stores one state row per key. A batch shuffles and writes only the keys it contains."""

    def __init__(self, folder: Folder, keys: Sequence[str], schema: str):
        self.keys = keys
        self.table = ChangeLog(folder, schema, keys)

    def running(
        self,
        rows: DataFrame,
        order: Sequence[str],
        batch: Batch,
        /,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Apply `running` across all batches so far. The schema holds the keys and aggregates."""
        values = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
        with_state = self._seeded(values, batch)
        agg_exprs = (
            agg.aggregate(name).alias(name) for name, agg in aggregates.items()
        )
        self.table.record(with_state.groupBy(*self.keys).agg(*agg_exprs), batch.id)
        running_aggs = {name: agg.of(name) for name, agg in aggregates.items()}
        return running(with_state, self.keys, order, **running_aggs).filter(
            F.isnotnull(order[0])
        )

    def previous(
        self, rows: DataFrame, order: Sequence[str], batch: Batch, /, **values: str
    ) -> DataFrame:
        """Apply `previous` across all batches so far. The schema holds the keys and source columns."""
        # Numbers and timestamps allow hash aggregation; a struct forces Spark to sort all the rows.
        sort_key = F.struct(*order) if len(order) > 1 else order[0]
        last_values = (F.max_by(name, sort_key).alias(name) for name in values.values())
        self.table.record(rows.groupBy(*self.keys).agg(*last_values), batch.id)
        with_state = self._seeded(rows, batch, self.table.read_batches([batch.id]))
        return previous(with_state, self.keys, order, **values).filter(
            F.isnotnull(order[0])
        )

    def _seeded(
        self, rows: DataFrame, batch: Batch, key_rows: DataFrame | None = None
    ) -> DataFrame:
        """Union `rows` with their state. `key_rows`, one per key, avoids a scan to find the keys."""
        stored = lookup_stored_rows(
            self.table, rows if key_rows is None else key_rows, self.keys, batch
        )
        return rows.unionByName(stored, allowMissingColumns=True)


def lookup_stored_rows(
    table: ChangeLog, rows: DataFrame, keys: Sequence[str], batch: Batch
) -> DataFrame:
    """Return the stored rows that match a batch's `rows` on `keys`, materialized for reuse."""
    if batch.id == 0:
        return table.read(before=0).drop(REMOVED, "changed_in")
    return materialize(table.look_up(batch.keys_in(rows, keys), batch.id))


class TimeRangeBuffer:
    """Buffers rows for range lookups by later rows, from `before` a row's timestamp to `after` it.

    Rows are partitioned into periods as long as the larger bound, so a batch reads only the periods
    in range of its rows, however late they are. A backlog that spans too many periods is
    partitioned by day instead.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        time: str,
        before: timedelta,
        after: timedelta,
    ):
        self.time = time
        self.before = before
        self.after = after
        self.period = max(before, after)
        self._by_period = PeriodTable(folder / "periods", schema, time, self.period)
        self._by_day = AppendTable(folder / "days", schema, time)

    def facts(self) -> dict[str, Column]:
        """Return the metrics a job must collect per batch: the `days` and `periods` in range."""
        return {
            "days": collect_days(self.time, self.before, self.after),
            "periods": collect_periods(self.time, self.period, self.before, self.after),
        }

    def add(self, rows: DataFrame, batch: Batch) -> None:
        is_backlog = len(batch.facts["periods"]) > MAX_PERIODS_PER_BATCH
        (self._by_day if is_backlog else self._by_period).add(rows, batch.id)

    def opened_by(self, batch: Batch) -> DataFrame:
        """Read earlier batches' rows from the period and day partitions in range of `batch`."""
        period_rows = self._by_period.look_back(batch.id, batch.facts["periods"])
        return period_rows.union(self._by_day.look_back(batch.id, batch.facts["days"]))

    def near(self, rows: DataFrame, keys: Sequence[str], batch: Batch) -> DataFrame:
        """Return the stored rows that may match new `rows`: same key, and in a period in range."""
        ts = F.col(self.time)
        start = floor_time(ts - self.before, self.period)
        periods = F.explode(
            F.sequence(start, ts + self.after, F.lit(self.period))
        ).alias("_period")
        stored = self.opened_by(batch).withColumn(
            "_period", floor_time(ts, self.period)
        )
        join_keys = batch.keys_in(
            rows.filter(self._may_reach_stored(batch)), [*keys, periods]
        )
        return materialize(
            stored.join(join_keys, join_keys.columns, "semi").drop("_period")
        )

    def _may_reach_stored(self, batch: Batch) -> Column:
        """Build a filter that excludes new rows too far from every non-empty period and day."""
        step = to_micros(self.period)
        periods = self._by_period.filled(batch.id, batch.facts["periods"])
        nearby_periods = {
            str(int(period) + offset)
            for period in periods
            for offset in (-step, 0, step)
        }

        days = self._by_day.filled(batch.id, batch.facts["days"])
        max_days = (self.before + self.after) // DAY + 2
        start_days = [
            F.date_sub(F.lit(day), offset) for day in days for offset in range(max_days)
        ]
        first_day = F.to_date(F.col(self.time) - self.before)
        return is_in_periods(
            self.time, self.period, sorted(nearby_periods)
        ) | first_day.isin(start_days)


def count_recent_arrivals(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    window: timedelta,
    name: str,
) -> DataFrame:
    """Add column `name`, counting the key's stored and new rows so far in the trailing `window`."""
    combined = rows.withColumn("count", F.lit(1).cast("long")).unionByName(
        stored.groupBy(*keys, EVENT_TIME).count(), allowMissingColumns=True
    )
    order = (*ARRIVAL_ORDER, EVENT_TIME)
    counted = with_trailing_sum_by_arrival(
        combined, keys, order, EVENT_TIME, window, "count", name
    )
    return counted.filter(F.isnotnull("seq")).drop("count")
