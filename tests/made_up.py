"""Synthetic trips, CSV lines and messages for tests, including malformed records."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelane import schema
from farelane.functions.grid import COARSE_GRID


def at(clock: str, day: int = 1) -> datetime:
    """Return the datetime for `clock` (HH:MM or HH:MM:SS) on the given day of March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02} {clock}")


def cell_to_coordinates(x: float, y: float) -> tuple[float, float]:
    """Return the longitude and latitude of a point in the north-west quadrant of a 500 m cell."""
    longitude = COARSE_GRID.west + (x - 0.75) * COARSE_GRID.cell_width
    return round(longitude, 6), round(
        COARSE_GRID.north - (y - 0.75) * COARSE_GRID.cell_height, 6
    )


def make_trip(
    dropoff="10:10", pickup=None, start=(155, 163), end=(157, 161), **overrides
) -> dict:
    dropoff = at(dropoff) if isinstance(dropoff, str) else dropoff
    pickup = (
        at(pickup)
        if isinstance(pickup, str)
        else pickup or dropoff - timedelta(minutes=10)
    )
    values = (
        "A",
        "H",
        pickup,
        dropoff,
        600.0,
        1.2,
        *cell_to_coordinates(*start),
        *cell_to_coordinates(*end),
        "CRD",
    )
    amounts = (8.0, 0.5, 0.5, 2.0, 0.0, 11.0)
    return dict(zip(schema.RECORD_FIELDS, (*values, *amounts), strict=True)) | overrides


def to_csv_line(record: dict, **overrides: str) -> str:
    """Serialize a trip as a CSV line, using the raw text in `overrides` for the named fields."""

    def format_value(value) -> str:
        return (
            f"{value:.6f}".removesuffix(".000000")
            if isinstance(value, float)
            else str(value)
        )

    return ",".join(
        overrides.get(name, format_value(record[name])) for name in schema.RECORD_FIELDS
    )


def make_message(
    offset: int, payload, partition: int = 0, received_at: datetime | None = None
) -> dict:
    payload = to_csv_line(payload) if isinstance(payload, dict) else payload
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "received_at": received_at or at("12:00") + timedelta(seconds=offset),
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def add_sequence_numbers(trips: list[dict], first_seq: int = 1) -> list[dict]:
    return [{"seq": seq, **trip} for seq, trip in enumerate(trips, first_seq)]


def create_arrow_table(rows: list[dict], spark_schema) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(spark_schema, timestamp_utc=False)
    )


def create_df(spark, rows: list[dict], spark_schema):
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def create_trips_df(spark, trips: list[dict]):
    return create_df(spark, add_sequence_numbers(trips), schema.TRIPS)


def create_lines_df(spark, **lines_by_file: list[str]):
    lines = [
        (file_name, line)
        for file_name, file_lines in lines_by_file.items()
        for line in file_lines
    ]
    rows = [
        dict(zip(schema.LINES.names, (n, *line))) for n, line in enumerate(lines, 1)
    ]
    return create_df(spark, rows, schema.LINES)


def write_tables(output_dir: Path, trips=(), lines=(), messages=()) -> None:
    pq.write_table(
        create_arrow_table(list(trips), schema.TRIPS), output_dir / "trips.parquet"
    )
    pq.write_table(
        create_arrow_table(list(lines), schema.LINES), output_dir / "trip_lines.parquet"
    )
    pq.write_table(
        create_arrow_table(list(messages), schema.MESSAGES),
        output_dir / "trip_messages.parquet",
    )


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write small tables with many ties, boundary values, hot keys, late rows and invalid values."""
    rng = random.Random(seed)
    trips, seq = [], -40
    for record in _generate_skewed_trips(rng, 700):
        seq += rng.choice([1, 2, 10**9])
        overrides = {
            name: _generate_edge_case_value(rng, record[name])
            for name in record
            if rng.random() < 0.015
        }
        trips.append({"seq": seq, **record, **overrides})
    rng.shuffle(trips)

    csv_lines = [
        _maybe_corrupt_line(rng, record) for record in _generate_skewed_trips(rng, 500)
    ]
    file_names = ["a.csv.gz", "a.csv.gz", "A.csv.gz", "dépôt 7/x=1%.gz", ""]
    lines = [(rng.choice(file_names), text) for text in csv_lines[:300]]
    lines += [("clean.csv.gz", to_csv_line(make_trip()))] * 8 + [
        ("clean.csv.gz", ""),
        ("blank.csv.gz", ""),
    ]

    messages = []
    offsets = [5, 5, 5]
    received_at = at("21:00")
    for payload in [
        *csv_lines[150:],
        *rng.sample(csv_lines, 30),
        None,
        b"",
        b"\xff" + csv_lines[0].encode(),
    ]:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1, 1, 1, 4])
        received_at += timedelta(milliseconds=rng.choice([0, 0, 1, 90_000]))
        messages += [
            make_message(offsets[partition], payload, partition, received_at)
        ] * rng.choice([1, 1, 2])
    rng.shuffle(messages)
    numbered_lines = (
        dict(zip(schema.LINES.names, (n, *line))) for n, line in enumerate(lines)
    )
    write_tables(output_dir, trips, numbered_lines, messages)


def _generate_skewed_trips(rng: random.Random, min_trips: int) -> list[dict]:
    cells = [(155, 163)] * 6 + [
        (155.5, 163),
        (156, 163),
        (9, 10),
        (10, 9),
        (1, 1),
        (300, 300),
    ]
    cells = cells * 3 + [(0, 5), (301, 5)]
    medallions = ["HOT"] * 8 + ["hot", " HOT", "", "é", "---", *"BCDEFGHIJK"]
    current_time, trips = at("20:00"), []
    while len(trips) < min_trips:
        current_time += timedelta(seconds=rng.choice([0] * 4 + [60] * 4 + [300]))
        current_time += timedelta(hours=30 * (rng.random() < 0.004))
        dropoff = current_time - timedelta(
            seconds=rng.choice([0] * 25 + [1, 899, 900, 1800, 3600, 86400])
        )
        dropoff = dropoff.replace(year=1968) if rng.random() < 0.03 else dropoff
        duration = rng.choice(
            [-60, 0, 60, 120, 120, 300, 600, 900, 901, rng.randrange(1, 1500)]
        )
        record = make_trip(
            dropoff,
            dropoff - timedelta(seconds=duration),
            rng.choice(cells),
            rng.choice(cells),
            medallion=rng.choice(medallions),
            trip_time_in_secs=duration + rng.choice([0.0] * 9 + [0.5]),
            trip_distance=rng.randrange(900) / 100,
            fare_amount=rng.randrange(-200, 5000) / 100,
            tip_amount=rng.choice(
                [0.0, 0.0, 1.005, -2.675, -30.0, 0.1, rng.randrange(2000) / 100]
            ),
        )
        trips += [record] * rng.choice([1] * 40 + [2, 2, 9])
    return trips


def _generate_edge_case_value(rng: random.Random, value):
    if isinstance(value, float):
        return rng.choice([None, math.nan, math.inf, -math.inf, -0.0, value * 1000])
    if isinstance(value, datetime):
        return rng.choice([None, value + timedelta(milliseconds=250)])
    return rng.choice([None, None, "a,b", "a\nb", '"quoted"'])


def _maybe_corrupt_line(rng: random.Random, record: dict) -> str:
    line = to_csv_line(record)
    if rng.random() < 0.8:
        return line
    raw_number = rng.choice(
        ["", "abc", "1e3", "+1", "1.", ".5", " 1", "١٢", "NaN", "007", "-0"]
    )
    raw_timestamp = rng.choice(
        [
            "2024-02-30 10:00:00",
            "2024-03-01T10:00:00",
            "2024-3-1 10:00:00",
            "2024-03-01 24:00:00",
        ]
        + ["2024-03-01 10:00:60", "0000-01-01 00:00:00", "2024-02-29 23:59:59", ""]
    )
    return rng.choice(
        [
            to_csv_line(record, tip_amount=raw_number),
            to_csv_line(record, dropoff_datetime=raw_timestamp),
        ]
        * 4
        + [
            "",
            "   ",
            line + ",",
            line[:40],
            line + "\n",
            f"{line}\r\n{line}",
            "\ufeff" + line,
        ]
        + [
            ",".join(schema.RECORD_FIELDS),
            to_csv_line(record, trip_time_in_secs="2147483648"),
        ]
        + [
            to_csv_line(record, pickup_longitude="9" * 25),
            to_csv_line(record, payment_type='"CRD'),
        ]
    )
