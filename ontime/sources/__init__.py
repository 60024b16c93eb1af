"""Readers and writers for Parquet tables, source CSV files, report folders and keyed tables."""
