"""Message analysis queries over the `tickets` table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.messages import links, wording
from ticketmill.sources.tables import read_standardized, read_table


def message_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords for each issue type."""
    return wording.extract_keywords(read_standardized(spark, data_dir))


def canned_reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents' canned replies with their mean CSAT and reopen rate."""
    return wording.find_canned_replies(read_table(spark, data_dir, "tickets"))


def linked_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets linked by mentions, directly or transitively, into cases."""
    return links.linked_groups(read_table(spark, data_dir, "tickets"))


def followup_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each follow-up ticket to the root ticket of its thread."""
    return links.resolve_threads(read_table(spark, data_dir, "tickets"))
