"""Airline on-time performance analytics on Apache Spark: ingestion, delay reports, delay models and streaming."""

__version__ = "0.1.0"
