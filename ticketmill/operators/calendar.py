"""Daily time series helpers: gap filling and calendar-day windows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], date_col: str, start: date, end: date
) -> DataFrame:
    """Return one row per key and day from `start` to `end` inclusive, zero-filling the counts of missing days.

    `daily` must have one row per key and day; all other columns are treated as counts. A key is included even if
    all its rows are outside the range. The data collected per key is bounded by the length of the range.
    """
    if start > end:
        raise ValueError(f"the range of days ends ({end}) before it starts ({start})")
    count_cols = [name for name in daily.columns if name not in (*keys, date_col)]
    entry = F.when(
        F.col(date_col).between(start, end), F.struct(date_col, F.struct(*count_cols))
    )
    series = daily.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("series")
    )
    date_spine = series.withColumn(
        date_col, F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    counts = F.try_element_at("series", F.col(date_col))
    return date_spine.select(
        *keys,
        date_col,
        *(F.coalesce(counts[name], F.lit(0)).alias(name) for name in count_cols),
    )


def day_window(
    keys: Sequence[str], date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range window between two calendar-day offsets, for a table with one row per key and day."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )
