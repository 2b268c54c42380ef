"""Deduplication and change detection for versioned tickets and uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.operators.windows import OrderedGroups, max_before
from ticketmill.schema import VERSION_ORDER


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence, n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, numbered from 1 in `rank_no`.

    Spark applies the limit in every task before the shuffle, so little of a hot group is shuffled.
    """
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col("rank_no") <= n)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping one row with the greatest values of `order`."""
    return top_per_group(df, keys, [F.desc(name) for name in order], 1).drop("rank_no")


def drop_missing_ticket_ids(tickets: DataFrame) -> DataFrame:
    """Filter out rows with a null `ticket_id`."""
    return tickets.where(F.col("ticket_id").isNotNull())


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each ticket, regardless of arrival order."""
    return last_per_key(drop_missing_ticket_ids(updates), ["ticket_id"], VERSION_ORDER)


def detect_state_changes(
    updates: DataFrame, tracked_cols: Sequence[str]
) -> OrderedGroups:
    """Return each ticket's first version and every version that differs from the previous one in `tracked_cols`.

    Comparison is null-safe. A redelivered version sorts next to its duplicate, so it never counts as a change.
    """
    versions = drop_missing_ticket_ids(updates).select(
        "ticket_id", *VERSION_ORDER, *tracked_cols
    )
    state = F.struct(*tracked_cols)
    return (
        OrderedGroups.of(versions, ["ticket_id"], VERSION_ORDER)
        .with_running(
            previous=max_before(F.struct(*VERSION_ORDER, state.alias("state")))
        )
        .where(~state.eqNullSafe(F.col("previous.state")))
    )
