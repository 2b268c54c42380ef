"""Column expressions for ticket fields: SLA limits, valid ratings, valid durations and sentiment levels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.rules import RATINGS, SENTIMENT_SCORES, SLA_HOURS

INFINITY = float("inf")


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in `mapping`, returning null if there is no match."""
    if not mapping:
        return F.lit(None)
    return F.coalesce(*(F.when(key == name, value) for name, value in mapping.items()))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sla_limit_hours(limits: Mapping[str, float] = SLA_HOURS) -> Column:
    """Return the SLA limit in hours for the title-cased `sla_plan`, or null if the plan has no limit."""
    return map_lookup(F.col("sla_plan"), limits)


def has_valid_hours() -> Column:
    """Check whether `resolution_time_hours` is finite and non-negative. NaN fails because it sorts above infinity."""
    hours = F.col("resolution_time_hours")
    return (hours >= 0) & (hours < INFINITY)


def valid_resolution_hours() -> Column:
    """Return `resolution_time_hours` if positive and finite, or null for open tickets and invalid values."""
    hours = F.col("resolution_time_hours")
    return F.when((hours > 0) & (hours < INFINITY), hours)


def valid_csat_score() -> Column:
    """Return `csat_score` if it is a valid rating, otherwise null."""
    score = F.col("csat_score")
    return F.when(score.isin(*RATINGS), score)


def was_reopened() -> Column:
    return F.col("reopened") == 1


def sentiment_level(scores: Mapping[str, int] = SENTIMENT_SCORES) -> Column:
    """Map `customer_sentiment` to a score, ignoring case and treating spaces as `_`. Unknown labels map to null."""
    normalized = F.replace(F.lower("customer_sentiment"), F.lit(" "), F.lit("_"))
    return map_lookup(
        normalized, {label.lower(): score for label, score in scores.items()}
    )
