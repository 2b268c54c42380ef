"""Queries that run each transform step in isolation on the full `tickets` table, to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators import cleaning, features
from ticketmill.schema import CATEGORY_COLUMNS
from ticketmill.sources.tables import read_table


def _read_raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def _read_cleaned_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_resolution_hours(
        cleaning.title_case(_read_raw_tickets(spark, data_dir))
    )


def fill_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's region, with nulls replaced by `Unknown`."""
    return cleaning.fill_region(_read_raw_tickets(spark, data_dir)).select(
        "ticket_id", "region"
    )


def fill_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's resolution summary, with nulls replaced by `Pending`."""
    return cleaning.fill_resolution_summary(_read_raw_tickets(spark, data_dir)).select(
        "ticket_id", "resolution_summary"
    )


def fill_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's resolution time in hours, with nulls replaced by 0."""
    return cleaning.fill_resolution_hours(_read_raw_tickets(spark, data_dir)).select(
        "ticket_id", "resolution_time_hours"
    )


def drop_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tickets without the two message body columns."""
    return cleaning.drop_long_text(_read_raw_tickets(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's ten category columns in title case."""
    return cleaning.title_case(_read_raw_tickets(spark, data_dir)).select(
        "ticket_id", *CATEGORY_COLUMNS
    )


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's `created_at` as a timestamp, or null if it is invalid."""
    return cleaning.parse_created_at(_read_raw_tickets(spark, data_dir)).select(
        "ticket_id", "created_at"
    )


def is_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's status and resolution flag."""
    return features.add_is_resolved(
        _read_cleaned_tickets(spark, data_dir).select("ticket_id", "status")
    )


def sla_breached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's SLA plan, resolution time and breach flag."""
    return features.add_sla_breached(
        _read_cleaned_tickets(spark, data_dir).select(
            "ticket_id", "sla_plan", "resolution_time_hours"
        )
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's sentiment label and score."""
    return features.add_sentiment_score(
        _read_cleaned_tickets(spark, data_dir).select("ticket_id", "customer_sentiment")
    )


def csat_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's CSAT score and bucket."""
    return features.add_csat_bucket(
        _read_raw_tickets(spark, data_dir).select("ticket_id", "csat_score")
    )


def resolution_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's resolution time and speed bucket."""
    return features.add_resolution_speed(
        _read_cleaned_tickets(spark, data_dir).select(
            "ticket_id", "resolution_time_hours"
        )
    )
