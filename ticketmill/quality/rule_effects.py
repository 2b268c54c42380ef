"""Checks for rule outputs that differ between presets or conflict with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.cleaning import title_case
from ticketmill.operators.features import (
    UNRESOLVED,
    add_csat_bucket,
    add_sentiment_score,
)
from ticketmill.rules import AS_CODED, CORRECTED, PENDING_SUMMARY, Rules

_PRESET_FEATURES = ("sentiment_score", "csat_bucket")


def compare_presets(tickets: DataFrame) -> DataFrame:
    """Count tickets by feature and by the pair of values produced under `AS_CODED` and `CORRECTED`."""
    input_counts = title_case(
        tickets.groupBy("customer_sentiment", "csat_score").count(),
        ["customer_sentiment"],
    )
    scored = _apply_preset(
        _apply_preset(input_counts, AS_CODED, "coded"), CORRECTED, "corrected"
    )
    value_pairs = (
        F.struct(
            F.lit(feature).alias("feature"),
            F.col(f"coded_{feature}").cast("string").alias("coded_value"),
            F.col(f"corrected_{feature}").cast("string").alias("corrected_value"),
        )
        for feature in _PRESET_FEATURES
    )
    return (
        scored.select(F.inline(F.array(*value_pairs)), "count")
        .groupBy("feature", "coded_value", "corrected_value")
        .agg(F.sum("count").alias("tickets"))
        .withColumn("differs", ~F.equal_null("coded_value", "corrected_value"))
    )


def _apply_preset(tickets: DataFrame, rules: Rules, prefix: str) -> DataFrame:
    scored = add_sentiment_score(tickets, any_spelling=rules.any_sentiment_spelling)
    bucketed = add_csat_bucket(scored, only_valid=rules.only_valid_ratings)
    return bucketed.withColumnsRenamed(
        {feature: f"{prefix}_{feature}" for feature in _PRESET_FEATURES}
    )


def resolution_conflicts(processed: DataFrame) -> DataFrame:
    """Count tickets by status, speed and pending summary, flagging inconsistent resolution states as `conflicting`."""
    is_pending = (F.col("resolution_summary") == PENDING_SUMMARY).alias(
        "summary_pending"
    )
    counts = processed.groupBy(
        "status", "is_resolved", "resolution_speed", is_pending
    ).agg(F.count("*").alias("tickets"))
    status_resolved = F.col("is_resolved") == 1
    speed_resolved = F.col("resolution_speed") != UNRESOLVED
    summary_resolved = ~F.col("summary_pending")
    return counts.withColumn(
        "conflicting",
        (status_resolved != speed_resolved) | (status_resolved != summary_resolved),
    ).drop("is_resolved")
