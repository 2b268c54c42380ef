"""Duplicate ticket id checks for the export, which has no primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.text import names_where
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.versions import drop_missing_ticket_ids


def _count_duplicate_variants(tickets: DataFrame) -> DataFrame:
    """Return the distinct rows of each duplicate id with their `count`.

    Duplicates are detected on the id alone, so the long text columns are shuffled only for the matching rows.
    """
    duplicate_ids = (
        drop_missing_ticket_ids(tickets)
        .groupBy("ticket_id")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    return (
        join_lookup(tickets, duplicate_ids, ["ticket_id"], "left_semi")
        .groupBy(*tickets.columns)
        .count()
    )


def find_conflicting_ids(tickets: DataFrame) -> DataFrame:
    """Return each `ticket_id` shared by rows that are not exact duplicates."""
    variant_counts = _count_duplicate_variants(tickets).groupBy("ticket_id").count()
    return variant_counts.where(F.col("count") > 1).drop("count")


def summarize_duplicates(tickets: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and differing columns for each duplicate id."""
    diff_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in tickets.columns
        if name != "ticket_id"
    }
    return (
        _count_duplicate_variants(tickets)
        .groupBy("ticket_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            names_where(diff_conditions).alias("differing_columns"),
        )
    )
