"""The five derived features of a processed ticket. Each function expects cleaned tickets and adds one column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.tickets import (
    to_flag,
    map_lookup,
    valid_csat_score,
    sentiment_level,
    sla_limit_hours,
)
from ticketmill.rules import (
    DETRACTOR_MAX,
    NEUTRAL_RATING,
    OPEN_HOURS,
    RESOLVED_STATUSES,
    SENTIMENT_SCORES,
    SLA_HOURS,
    SPEED_BOUNDS,
)

# Resolution speed labels: for open tickets, for each upper bound, and for values above the last bound.
UNRESOLVED = "Unresolved"
BOUNDED_SPEEDS = ("Fast", "Normal", "Slow")
SLOWEST_SPEED = "Very Slow"


def add_is_resolved(
    tickets: DataFrame, statuses: Sequence[str] = RESOLVED_STATUSES
) -> DataFrame:
    """Add `is_resolved`: 1 if the status exactly matches one of `statuses`, else 0."""
    return tickets.withColumn("is_resolved", to_flag(F.col("status").isin(*statuses)))


def add_sla_breached(
    tickets: DataFrame, limits: Mapping[str, float] = SLA_HOURS
) -> DataFrame:
    """Add `sla_breached`: 1 if the resolution time exceeds the plan's limit or is NaN. Unlisted plans never breach."""
    return tickets.withColumn(
        "sla_breached",
        to_flag(F.col("resolution_time_hours") > sla_limit_hours(limits)),
    )


def add_sentiment_score(
    tickets: DataFrame,
    scores: Mapping[str, int] = SENTIMENT_SCORES,
    default: int = 0,
    any_spelling: bool = False,
) -> DataFrame:
    """Add `sentiment_score` by looking up the sentiment label in `scores`. Matching is exact unless `any_spelling`."""
    score = (
        sentiment_level(scores)
        if any_spelling
        else map_lookup(F.col("customer_sentiment"), scores)
    )
    return tickets.withColumn("sentiment_score", F.coalesce(score, F.lit(default)))


def add_csat_bucket(
    tickets: DataFrame,
    detractor_max: int = DETRACTOR_MAX,
    neutral: int = NEUTRAL_RATING,
    only_valid: bool = False,
) -> DataFrame:
    """Add `csat_bucket`: Detractor, Neutral, or otherwise Promoter. With `only_valid`, null without a valid rating."""
    score = F.col("csat_score")
    bucket = (
        F.when(score <= detractor_max, "Detractor")
        .when(score == neutral, "Neutral")
        .otherwise("Promoter")
    )
    return tickets.withColumn(
        "csat_bucket",
        F.when(valid_csat_score().isNotNull(), bucket) if only_valid else bucket,
    )


def add_resolution_speed(
    tickets: DataFrame, bounds: Sequence[float] = SPEED_BOUNDS
) -> DataFrame:
    """Add `resolution_speed`: Unresolved at zero hours, otherwise bucketed by the inclusive upper `bounds`."""
    hours = F.col("resolution_time_hours")
    speed = F.when(hours == OPEN_HOURS, UNRESOLVED)
    for bound, label in zip(bounds, BOUNDED_SPEEDS, strict=True):
        speed = speed.when(hours <= bound, label)
    return tickets.withColumn("resolution_speed", speed.otherwise(SLOWEST_SPEED))
