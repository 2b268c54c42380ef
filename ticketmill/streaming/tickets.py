"""Live tables built from streams of tickets and ticket versions.

Each is an aggregation that is independent of arrival order, so late rows and restarts cannot change
the result. Spark partially aggregates each key's rows before the shuffle, so hot keys do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.tickets import to_flag, sla_limit_hours, was_reopened
from ticketmill.functions.times import hours_between
from ticketmill.lake import Lake
from ticketmill.operators.cleaning import (
    drop_null_created_at,
    parse_created_at,
    title_case,
)
from ticketmill.operators.features import add_is_resolved, add_sla_breached
from ticketmill.operators.versions import drop_missing_ticket_ids
from ticketmill.reports.customers import drop_missing_customer_ids
from ticketmill.schema import VERSION_ORDER
from ticketmill.sources.snapshots import SnapshotTable
from ticketmill.streaming.live_tables import (
    AggregateSpec,
    maintain_aggregate,
    maintain_summary,
)

# An episode ends when a customer is inactive for longer than this.
EPISODE_GAP_HOURS = 24


def track_hourly_kpis(
    lake: Lake, tickets: DataFrame, name: str = "hourly_kpis", every: str | None = None
) -> DataFrame:
    """Maintain counts of tickets, resolutions and breaches per creation hour and SLA plan."""
    cleaned = drop_null_created_at(
        parse_created_at(title_case(tickets, ["status", "sla_plan"]))
    )
    flagged = add_sla_breached(add_is_resolved(cleaned)).withColumn(
        "hour_start", F.date_trunc("hour", "created_at")
    )
    totals = {
        "tickets": F.lit(1),
        "resolved": F.col("is_resolved"),
        "breached": F.col("sla_breached"),
    }
    return maintain_aggregate(
        lake,
        name,
        AggregateSpec(flagged, ["hour_start", "sla_plan"], totals),
        every=every,
    )


def track_queues(
    lake: Lake, updates: DataFrame, name: str = "queue_counts", every: str | None = None
) -> DataFrame:
    """Maintain ticket counts by the status and priority of each ticket's latest version.

    Each batch subtracts its tickets from their old queues and adds them to their new ones, without a full recount.
    """
    queue_keys = ["status", "priority"]
    version = F.struct(
        *VERSION_ORDER, *queue_keys, to_flag(was_reopened()).alias("reopened")
    )
    spec = AggregateSpec(
        title_case(drop_missing_ticket_ids(updates), queue_keys),
        ["ticket_id"],
        greatest={"newest": version},
    )

    def update_counts(
        table: SnapshotTable, before: DataFrame, after: DataFrame, label: str
    ) -> None:
        retractions = before.select("newest.*").selectExpr(
            *queue_keys, "-1L AS tickets", "-reopened AS reopened"
        )
        deltas = retractions.union(
            after.select("newest.*").selectExpr(*queue_keys, "1L", "reopened")
        )
        by_queue = (deltas.union(table.read()) if table.exists() else deltas).groupBy(
            *queue_keys
        )
        counts = by_queue.agg(
            F.sum("tickets").alias("tickets"), F.sum("reopened").alias("reopened")
        )
        table.replace(counts.where("tickets > 0"), label=label)

    return maintain_summary(lake, name, spec, ["ticket_id"], update_counts, every)


def track_breach_alerts(
    lake: Lake,
    updates: DataFrame,
    name: str = "breach_alerts",
    every: str | None = None,
) -> DataFrame:
    """Maintain one alert per ticket, from its earliest version that exceeds the SLA limit, whether resolved or open."""
    versions = parse_created_at(
        title_case(drop_missing_ticket_ids(updates), ["sla_plan"])
    ).withColumns(
        {
            "elapsed_hours": F.coalesce(
                "resolution_time_hours", hours_between("created_at", "exported_at")
            ),
            "still_open": F.isnull("resolution_time_hours"),
        }
    )
    alert = F.struct(*VERSION_ORDER, "sla_plan", "elapsed_hours", "still_open")
    spec = AggregateSpec(
        versions.where(F.col("elapsed_hours") > sla_limit_hours()),
        ["ticket_id"],
        least={"alert": alert},
    )
    fields = [
        f"alert.{field}"
        for field in (
            "update_id",
            "exported_at",
            "sla_plan",
            "elapsed_hours",
            "still_open",
        )
    ]
    return maintain_aggregate(
        lake, name, spec, lambda df: df.select("ticket_id", *fields), every=every
    )


def track_episodes(
    lake: Lake,
    tickets: DataFrame,
    name: str = "customer_episodes",
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's episodes: sessions of consecutive tickets at most `EPISODE_GAP_HOURS` apart.

    The state holds one summary per customer and time slot of that length, since tickets in a slot always share an
    episode. Each batch re-sessionizes the slots of its customers, so a late ticket can merge two episodes.
    """
    created_at = F.col("created_at")
    slot = F.floor(
        hours_between(F.timestamp_seconds(F.lit(0)), created_at) / EPISODE_GAP_HOURS
    )
    spec = AggregateSpec(
        drop_null_created_at(
            parse_created_at(drop_missing_customer_ids(tickets))
        ).withColumn("slot", slot),
        ["customer_id", "slot"],
        totals={"tickets": F.lit(1), "reopened": to_flag(was_reopened())},
        least={"first_at": created_at},
        greatest={"last_at": created_at},
    )

    def update_episodes(
        table: SnapshotTable, _before: DataFrame, after: DataFrame, label: str
    ) -> None:
        table.supersede(_merge_slots_into_episodes(after), ["customer_id"], label)

    return maintain_summary(lake, name, spec, ["customer_id"], update_episodes, every)


def _merge_slots_into_episodes(slots: DataFrame) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy("slot")
    exceeds_gap = (
        hours_between(F.lag("last_at").over(window), "first_at") > EPISODE_GAP_HOURS
    )
    sessionized = slots.withColumn("after_gap", exceeds_gap).withColumn(
        "episode", F.count_if("after_gap").over(window)
    )
    episodes = sessionized.groupBy("customer_id", "episode").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("tickets").alias("tickets"),
        F.sum("reopened").alias("reopened"),
    )
    return episodes.drop("episode")
