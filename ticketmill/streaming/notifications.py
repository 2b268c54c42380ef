"""Live tables built from the stream of upload notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.object_keys import RAW_PREFIX
from ticketmill.lake import Lake
from ticketmill.operators.windows import OrderedGroups, min_after, sum_before
from ticketmill.sources.notifications import notified_uploads, route_notifications
from ticketmill.sources.snapshots import SnapshotTable
from ticketmill.sources.uploads import zone_uploads
from ticketmill.streaming.live_tables import (
    AggregateSpec,
    maintain_aggregate,
    maintain_summary,
)
from ticketmill.streaming.runner import build_append_writer

UPLOAD_COLUMNS = ("upload_id", "object_key", "uploaded_at")
UPLOAD_DAY_COLUMN = "upload_day"


def track_load_requests(
    lake: Lake,
    messages: DataFrame,
    name: str = "load_requests",
    prefix: str = RAW_PREFIX,
    every: str | None = None,
) -> DataFrame:
    """Maintain one load request per write to the raw zone, deduplicating notifications however late they arrive.

    Malformed messages are appended to `quarantine/<name>`.
    """
    records = route_notifications(messages, prefix)
    spec = AggregateSpec(
        records.where((F.col("action") == "process") & F.isnotnull("sequencer")),
        ["object_key", "sequencer"],
        totals={"deliveries": F.lit(1)},
        least={"first_received_at": F.col("received_at")},
    )
    columns = [*spec.keys, "first_received_at", "deliveries"]
    malformed = records.where(F.col("action") == "unreadable").withColumnRenamed(
        "unreadable_payload", "payload"
    )
    quarantine_writer = build_append_writer(
        malformed.select(*messages.columns), lake.path("quarantine", name)
    )
    extra_writers = {f"{name}_quarantine": quarantine_writer}
    return maintain_aggregate(
        lake, name, spec, lambda df: df.select(columns), extra_writers, every
    )


def track_missed_uploads(
    lake: Lake,
    uploads: DataFrame,
    messages: DataFrame,
    name: str = "upload_notifications",
    max_delay: timedelta = timedelta(minutes=15),
    prefix: str = RAW_PREFIX,
    every: str | None = None,
) -> DataFrame:
    """Maintain each raw upload's count of notifications received within `max_delay`, and a `missed` flag.

    An upload appears immediately, flagged as missed until its first notification arrives. Both streams are grouped
    by object key and upload day, and a batch rematches only the groups it affects. A notification is stored under
    every upload day that it could match.
    """
    received_at = F.col("received_at")
    days = F.explode(
        F.sequence(F.to_date(received_at - max_delay), F.to_date(received_at))
    )
    raw_uploads = zone_uploads(uploads, prefix).select(
        *UPLOAD_COLUMNS, F.to_date("uploaded_at").alias(UPLOAD_DAY_COLUMN)
    )
    notifications = notified_uploads(messages, prefix).select(
        "object_key", received_at, days.alias(UPLOAD_DAY_COLUMN)
    )
    events = raw_uploads.unionByName(notifications, allowMissingColumns=True)
    spec = AggregateSpec(events, events.columns, totals={"times": F.lit(1)})
    group_keys = ["object_key", UPLOAD_DAY_COLUMN]

    def update_matches(
        table: SnapshotTable, _before: DataFrame, after: DataFrame, label: str
    ) -> None:
        table.supersede(
            _match_notifications_in_window(after, max_delay), group_keys, label
        )

    return maintain_summary(lake, name, spec, group_keys, update_matches, every).drop(
        UPLOAD_DAY_COLUMN
    )


def _match_notifications_in_window(
    events: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Count each upload's notifications as the change in its key's running count from window start to window end.

    A join would pair every upload of a frequently overwritten key with all the notifications of nearby uploads.
    """
    uploaded_at = F.col("uploaded_at")
    side = F.col("side")
    start_marker, notification_marker, end_marker = (
        F.struct(timestamp.alias("time"), F.lit(side_value).alias("side"))
        for side_value, timestamp in enumerate(
            (uploaded_at, F.col("received_at"), uploaded_at + max_delay), -1
        )
    )
    markers = F.when(uploaded_at.isNull(), F.array(notification_marker)).otherwise(
        F.array(start_marker, end_marker)
    )
    running_counts = (
        OrderedGroups.of(
            events.select("*", F.inline(markers)),
            ["object_key", UPLOAD_DAY_COLUMN],
            ["time", "side"],
        )
        .with_running(
            so_far=sum_before(F.when(side == 0, F.col("times"))),
            next_at=min_after("received_at"),
        )
        .rows()
    )
    notification_count = F.sum(side * F.col("so_far"))
    return (
        running_counts.where(side != 0)
        .groupBy(UPLOAD_DAY_COLUMN, *UPLOAD_COLUMNS)
        .agg(
            notification_count.alias("notifications"),
            F.when(notification_count > 0, F.min("next_at")).alias("first_received_at"),
            (notification_count == 0).alias("missed"),
        )
    )
