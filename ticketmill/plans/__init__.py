"""Batch jobs that write tables: loading, publishing, merging, compacting and exporting."""
