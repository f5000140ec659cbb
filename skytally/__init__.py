"""Batch and streaming analytics over flight-tracking snapshots, built on PySpark."""

__version__ = "0.1.0"
