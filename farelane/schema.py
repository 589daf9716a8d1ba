"""Schemas for the three representations of a trip: record, archive line and broker message."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 17 fields of a trip, in CSV column order.
RECORD = StructType(
    [
        StructField("medallion", StringType()),
        StructField("hack_license", StringType()),
        StructField("pickup_datetime", TimestampType()),
        StructField("dropoff_datetime", TimestampType()),
        StructField("trip_time_in_secs", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("fare_amount", DoubleType()),
        StructField("surcharge", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)
RECORD_FIELDS = tuple(RECORD.names)

# `seq` is unique and gives the order in which trips arrived.
TRIPS = StructType([StructField("seq", LongType()), *RECORD.fields])

LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("raw_line", StringType()),
    ]
)

MESSAGES = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("msg_partition", LongType()),
        StructField("received_at", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("payload", BinaryType()),
    ]
)

DURATION = "trip_time_in_secs"
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# A trip's event time is its drop-off time; `seq` breaks ties.
EVENT_TIME = "dropoff_datetime"
EVENT_ORDER = (EVENT_TIME, "seq")
EVENT_TYPES = "seq bigint, dropoff_datetime timestamp"
ARRIVAL_ORDER = ("seq",)

TAXI = ("medallion",)
TAXI_AND_TIMES = ("medallion", "pickup_datetime", EVENT_TIME)

MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("received_at", *MESSAGE_ID)
