"""Row-level cleaning of raw tickets. All steps support streaming; only `drop_null_created_at` changes the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ticketmill.functions.times import parse_timestamp
from ticketmill.rules import (
    CREATED_AT_FORMAT,
    OPEN_HOURS,
    PENDING_SUMMARY,
    UNKNOWN_REGION,
)
from ticketmill.schema import CATEGORY_COLUMNS, LONG_TEXT_COLUMNS


def fill_nulls(tickets: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace each column's nulls with its default. Unlike `fillna`, this preserves NaN."""
    return tickets.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def fill_region(tickets: DataFrame, value: str = UNKNOWN_REGION) -> DataFrame:
    """Fill null regions with a placeholder that reports can group by."""
    return fill_nulls(tickets, {"region": value})


def fill_resolution_summary(
    tickets: DataFrame, value: str = PENDING_SUMMARY
) -> DataFrame:
    """Mark null resolution summaries as pending, regardless of ticket status."""
    return fill_nulls(tickets, {"resolution_summary": value})


def fill_resolution_hours(tickets: DataFrame, value: float = OPEN_HOURS) -> DataFrame:
    """Cast `resolution_time_hours` to double and fill nulls (open tickets) with `value`, zero by default."""
    hours = F.col("resolution_time_hours").try_cast("double")
    return tickets.withColumn(
        "resolution_time_hours", F.coalesce(hours, F.lit(float(value)))
    )


def title_case(
    tickets: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Convert each space-separated word in `columns` to title case. Whitespace is not trimmed."""
    return tickets.withColumns({name: F.initcap(name) for name in columns})


def parse_created_at(
    tickets: DataFrame, fmt: str = CREATED_AT_FORMAT, strict: bool = False
) -> DataFrame:
    """Parse `created_at` as a timestamp. Strings that don't match `fmt` become null, or raise an error if `strict`."""
    raw = F.col("created_at")
    if not isinstance(tickets.select(raw).schema[0].dataType, StringType):
        return tickets.withColumn("created_at", raw.cast("timestamp"))
    parsed = parse_timestamp(raw, fmt)
    if strict:
        error_message = F.concat(
            F.lit(f"created_at is not a time in the format {fmt}: "), raw
        )
        parsed = F.coalesce(
            parsed, F.when(raw.isNotNull(), F.raise_error(error_message))
        )
    return tickets.withColumn("created_at", parsed)


def drop_long_text(
    tickets: DataFrame, columns: Sequence[str] = LONG_TEXT_COLUMNS
) -> DataFrame:
    """Drop the message bodies, which account for most of the data size. Missing columns are ignored."""
    return tickets.drop(*columns)


def standardize(tickets: DataFrame) -> DataFrame:
    """Normalize the categories and parse `created_at`, preserving message bodies and the nulls of open tickets."""
    return parse_created_at(title_case(fill_region(tickets)))


def drop_null_created_at(tickets: DataFrame) -> DataFrame:
    """Filter out cleaned tickets with a null `created_at`."""
    return tickets.where(F.col("created_at").isNotNull())
