"""Streaming jobs that detect congestion from chains of trips with increasing durations."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.functions.grid import START_CELL_TYPES
from farelane.operators.slicing import share_out
from farelane.plans import congestion
from farelane.schema import ARRIVAL_ORDER, DURATION, EVENT_ORDER, EVENT_TIME, TAXI
from farelane.scratch import materialize
from farelane.sinks.tables import REMOVED, ChangeLog, LabelledLog
from farelane.streaming.carry import lookup_stored_rows
from farelane.streaming.job import Batch, OrderedJob

_TRIP_SCHEMA = f"seq bigint, medallion string, {DURATION} double, {START_CELL_TYPES}"
_CHAIN_SCHEMA = f"first_seq bigint, last_seq bigint, {START_CELL_TYPES}"


class CongestedCells(OrderedJob):
    """Logs a trip's pickup cell when the last trip of its chain arrives.

    State holds only trips with incomplete chains. Their successors' chains are also incomplete, so
    recomputing chains from the state and the new trips gives the same links. A batch loads state
    only for its own taxis, and writes only the chains that it starts or completes.
    """

    def __init__(self, folder: Folder, length: int = congestion.DEFAULT_CHAIN_LENGTH):
        super().__init__(folder)
        self.length = length
        self.unfinished = ChangeLog(
            folder / "state" / "unfinished", _TRIP_SCHEMA, ["seq"]
        )
        self.chains = LabelledLog(folder / "log", "Q4", _CHAIN_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return congestion.select_chain_trips(stream, ARRIVAL_ORDER)

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        trips = batch.rows.unionByName(
            lookup_stored_rows(self.unfinished, batch.rows, TAXI, batch)
        )
        chains = materialize(
            congestion.with_last_seq(trips, ARRIVAL_ORDER, self.length)
        )
        self.log(self.chains, congestion.select_completed_chains(chains), batch)
        was_stored = F.col("seq") < batch.facts["first_seq"]
        is_complete = F.isnotnull("last_seq")
        changed = chains.filter(was_stored == is_complete).withColumn(
            REMOVED, is_complete
        )
        self.unfinished.record(changed, batch.id)

    def result(self) -> DataFrame:
        return self.chains.entries()


class ExpiringCongestion(OrderedJob):
    """Logs completed chains, expiring a chain when its taxi reports a trip `within` or more later.

    State holds the trips of open chains, at most `length` - 1 per chain. A trip whose own chain
    has ended is retained only while it belongs to another open chain.
    """

    def __init__(
        self,
        folder: Folder,
        within: timedelta = timedelta(hours=2),
        length: int = congestion.DEFAULT_CHAIN_LENGTH,
    ):
        super().__init__(folder)
        self.within, self.length = within, length
        self.members = ChangeLog(
            folder / "state" / "members",
            f"{_TRIP_SCHEMA}, {EVENT_TIME} timestamp, open boolean",
            ["seq"],
        )
        self.chains = LabelledLog(folder / "log", "Q4", _CHAIN_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return congestion.select_chain_trips(stream, EVENT_ORDER).withColumn(
            "open", F.lit(True)
        )

    def advance(self, batch: Batch, state: dict[str, Any]) -> None:
        trips = batch.rows.unionByName(
            lookup_stored_rows(self.members, batch.rows, TAXI, batch)
        )
        trips = materialize(congestion.with_expiry(trips, ARRIVAL_ORDER, self.within))
        chains = materialize(
            congestion.with_last_seq(trips, ARRIVAL_ORDER, self.length)
        )

        unexpired = chains.filter("open AND (expiry IS NULL OR last_seq < expiry)")
        self.log(self.chains, congestion.select_completed_chains(unexpired), batch)

        chains = chains.withColumn(
            "open", F.expr("open AND expiry IS NULL AND last_seq IS NULL")
        )
        was_stored = F.col("seq") < batch.facts["first_seq"]
        batch_size = batch.facts["size"]
        # An open chain contains only trips whose own chains are also incomplete.
        candidates = chains.filter(was_stored | F.isnull("last_seq"))
        active_seqs = chains.filter("open").select(F.explode("chain").alias("seq"))
        candidates, active_seqs = (
            share_out(df, batch_size, "seq") for df in (candidates, active_seqs)
        )
        flagged = candidates.join(
            active_seqs.distinct().withColumn(REMOVED, F.lit(False)), "seq", "left"
        )
        changed = flagged.fillna(True, REMOVED).filter(was_stored | ~F.col(REMOVED))
        self.members.record(changed, batch.id)

    def result(self) -> DataFrame:
        return self.chains.entries()
