"""Helpers for splitting a backlog into batches for incremental processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_by_time(df: DataFrame, time_col: str, num_batches: int) -> Column:
    """Return a zero-based batch number that divides the range of `time_col` into equal, consecutive intervals.

    The expression can be reused on other DataFrames with that column: timestamps before or after the range
    go to the first or last batch, respectively.
    """
    micros = F.unix_micros(time_col)
    start, end = df.agg(F.min(micros), F.max(micros)).first()
    boundaries = (
        []
        if start is None
        else [start + (end - start) * i // num_batches for i in range(1, num_batches)]
    )
    return sum(((micros > boundary).cast("int") for boundary in boundaries), F.lit(0))


def batch_by_hash(df: DataFrame, num_batches: int) -> Column:
    """Return a deterministic, zero-based batch number for rows without an arrival timestamp."""
    return F.pmod(F.xxhash64(*df.columns), num_batches)


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into consecutive batches by `time_col`, which must not contain nulls."""
    batch_no = batch_by_time(df, time_col, num_batches)
    return [df.where(batch_no == i) for i in range(num_batches)]
