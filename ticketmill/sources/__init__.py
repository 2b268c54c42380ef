"""Readers and writers for input tables, CSV uploads, notifications, Parquet snapshots and the catalog."""
