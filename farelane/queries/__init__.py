"""Entry points that run each job with default settings, given a SparkSession and a data directory.

The directory contains `trips.parquet`, `trip_lines.parquet` and `trip_messages.parquet`. Queries
that write data use a new directory under `spark.checkpoint.dir`.
"""
