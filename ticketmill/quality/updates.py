"""Merge previews and late-arrival metrics for ticket updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.text import names_where
from ticketmill.functions.times import SECONDS_PER_HOUR
from ticketmill.operators.joins import can_broadcast, join_lookup, with_may_match
from ticketmill.operators.transform import transform_tickets
from ticketmill.operators.versions import drop_missing_ticket_ids, get_latest_versions
from ticketmill.operators.windows import min_after, with_running_aggregates
from ticketmill.schema import VERSION_ORDER
from ticketmill.workspace import stage


def preview_merge(processed: DataFrame, updates: DataFrame) -> DataFrame:
    """Report how merging the latest version of each updated ticket would change the processed table.

    `change_type` is `added`, `changed` (with the `changed_columns`), `unchanged`, or `ambiguous` if the
    table has conflicting rows for that id.
    """
    row = F.struct(*processed.columns)
    # Stage only the ids, so that the join below can reuse the shuffle that selects the latest versions.
    latest = transform_tickets(get_latest_versions(updates))
    updated_ids = stage(drop_missing_ticket_ids(updates).select("ticket_id").distinct())
    candidates = processed
    # Equal ids of different types have different hashes, so a Bloom filter would miss them.
    if (
        not can_broadcast(updated_ids)
        and updated_ids.rows.dtypes == processed.select("ticket_id").dtypes
    ):
        candidates = with_may_match(processed, updated_ids, ["ticket_id"]).where(
            "may_match"
        )
    matched = join_lookup(candidates, updated_ids, ["ticket_id"], "left_semi")
    existing = matched.groupBy("ticket_id").agg(
        F.min(row).alias("old"), (F.min(row) != F.max(row)).alias("ambiguous")
    )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(F.col("ambiguous"), "ambiguous")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
    changed_columns = names_where(
        {name: ~old[name].eqNullSafe(new[name]) for name in processed.columns}
    )
    joined = latest.select("ticket_id", row.alias("new")).join(
        existing, "ticket_id", "left"
    )
    return joined.select(
        "ticket_id",
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def lateness_by_day(
    updates: DataFrame, late_threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count deliveries and distinct, late and out-of-order versions per arrival day."""
    versions = updates.groupBy("ticket_id", *VERSION_ORDER, "arrived_at").count()
    arrivals = with_running_aggregates(
        versions, ["ticket_id"], VERSION_ORDER, newer_arrived_at=min_after("arrived_at")
    )
    delay = F.floor(
        (F.unix_micros("arrived_at") - F.unix_micros("exported_at")).cast(
            "decimal(20,0)"
        )
        / 1_000_000
    )
    is_out_of_order = F.col("ticket_id").isNotNull() & (
        F.col("newer_arrived_at") < F.col("arrived_at")
    )
    return arrivals.groupBy(F.to_date("arrived_at").alias("arrival_day")).agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("versions"),
        F.count_if(delay > late_threshold_seconds).alias("late_versions"),
        F.count_if(is_out_of_order).alias("overtaken_versions"),
        F.max(delay).cast("long").alias("max_delay_seconds"),
    )
