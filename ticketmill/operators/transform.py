"""The end-to-end ticket transform, shared by every batch and streaming load."""

from pyspark.sql import DataFrame

from ticketmill.operators import cleaning, features
from ticketmill.rules import AS_CODED, Rules
from ticketmill.schema import require_columns


def transform_tickets(tickets: DataFrame, rules: Rules = AS_CODED) -> DataFrame:
    """Clean raw tickets, drop the message bodies and add the five feature columns, preserving all rows.

    Columns not used by any rule pass through. The result is a projection, so it needs no shuffle, and
    column pruning lets downstream queries compute and read only the columns they use.

    Raises:
        MissingColumnsError: if a column required by the rules is missing.
    """
    require_columns(tickets)
    return (
        tickets.transform(cleaning.drop_long_text)
        .transform(cleaning.standardize)
        .transform(cleaning.fill_resolution_summary)
        .transform(cleaning.fill_resolution_hours)
        .transform(features.add_is_resolved, rules.resolved_statuses)
        .transform(features.add_sla_breached, rules.sla_hours)
        .transform(
            features.add_sentiment_score, any_spelling=rules.any_sentiment_spelling
        )
        .transform(features.add_csat_bucket, only_valid=rules.only_valid_ratings)
        .transform(features.add_resolution_speed, rules.speed_bounds)
    )
