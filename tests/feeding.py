"""Helpers for feeding synthetic rows to a streaming job."""

from pathlib import Path

import pyarrow.parquet as pq

from farelane import schema
from farelane.sources.tables import stream_folder
from tests.made_up import (
    create_df,
    make_message,
    add_sequence_numbers,
    create_arrow_table,
)


class Inbox:
    """A file stream source that gains one Parquet file per `deliver` call."""

    def __init__(self, spark, path: Path, source_schema):
        path.mkdir()
        self.path = path
        self.declared = source_schema
        self.n_rows = 0
        self.stream = stream_folder(spark, str(path), source_schema)

    def deliver(self, rows: list[dict]):
        pq.write_table(create_arrow_table(rows, self.declared), self.path / "_arriving")
        (self.path / "_arriving").rename(self.path / f"{self.n_rows}.parquet")
        self.n_rows += len(rows)
        return self.stream

    def send(self, *payloads):
        return self.deliver(
            [
                make_message(*indexed_payload)
                for indexed_payload in enumerate(payloads, self.n_rows)
            ]
        )


def process_batches(job, *batches: list[dict]):
    """Pass batches of trips directly to a job, assigning consecutive sequence numbers."""
    next_seq = 1
    for batch_id, trips in enumerate(batches):
        batch_df = create_df(
            job.folder.spark, add_sequence_numbers(trips, next_seq), schema.TRIPS
        )
        job.process(job.prepare(batch_df), batch_id)
        next_seq += len(trips)
    return job


def replay_each_batch(job):
    original_absorb = job.absorb
    job.absorb = lambda batch: (original_absorb(batch), original_absorb(batch))
    return job


def crash(*_):
    raise RuntimeError("lost")
