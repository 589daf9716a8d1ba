"""Batch and streaming taxi-trip analytics on Spark."""

__version__ = "0.1.0"
