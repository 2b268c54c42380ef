"""Structured Streaming jobs that keep lake tables up to date.

Each job takes a streaming DataFrame from any source. By default it processes all available data and
returns, which suits scheduled runs; with `every="30 seconds"` it keeps running. Either way it resumes from
its checkpoint in the lake.
"""
