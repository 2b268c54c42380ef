"""Queries that run the streaming jobs on the input tables in `data_dir`, writing to a scratch lake.

The columns that a job reads are replayed in `NUM_BATCHES` batches. The job stops after each batch and resumes
from its checkpoint.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ticketmill.lake import Lake
from ticketmill.models.message_labels import IssueTypeModel
from ticketmill.models.outcomes import BreachRiskModel
from ticketmill.models.training import train_and_save_model
from ticketmill.operators.batches import batch_by_hash, batch_by_time, split_by_time
from ticketmill.plans import merge
from ticketmill.plans.publish import register_all_tables
from ticketmill.schema import CATEGORY_COLUMNS, VERSION_ORDER
from ticketmill.sources.tables import read_standardized, read_table
from ticketmill.streaming import ingest, notifications, tickets, triage
from ticketmill.streaming.inbox import replay

NUM_BATCHES = 3

# Counts rows, distinct IDs, resolutions and breaches per SLA plan in table `:qualified`, labeled `:shown` in the result.
_PLAN_COUNTS_SQL = """
SELECT :shown AS table_name, sla_plan, count(*) AS tickets, count(DISTINCT ticket_id) AS ticket_ids,
       sum(is_resolved) AS resolved, sum(sla_breached) AS breached
FROM IDENTIFIER(:qualified)
GROUP BY sla_plan
"""

Result = TypeVar("Result")


def _run_replay(job: Callable[[Lake, DataFrame], Result], df: DataFrame) -> Result:
    lake = Lake.scratch(df.sparkSession)
    for stream in replay(df, batch_by_hash(df, NUM_BATCHES), NUM_BATCHES):
        result = job(lake, stream)
    return result


def ingest_on_arrival_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot as uploads arrive, and return the final version."""
    return _run_replay(
        ingest.refresh_on_uploads, read_table(spark, data_dir, "upload_files")
    ).processed


def ingest_on_arrival_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the processed records of each raw upload as it arrives, and return all of them."""
    return _run_replay(
        ingest.append_uploads, read_table(spark, data_dir, "upload_files")
    ).processed


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets, resolutions and breaches per hour and SLA plan."""
    columns = ["created_at", "status", "sla_plan", "resolution_time_hours"]
    return _run_replay(
        tickets.track_hourly_kpis,
        read_table(spark, data_dir, "tickets").select(columns),
    )


def stream_customer_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's tickets into contact episodes."""
    columns = ["customer_id", "created_at", "reopened"]
    return _run_replay(
        tickets.track_episodes, read_table(spark, data_dir, "tickets").select(columns)
    )


def stream_queue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by current status and priority."""
    columns = ["ticket_id", *VERSION_ORDER, "status", "priority", "reopened"]
    return _run_replay(
        tickets.track_queues,
        read_table(spark, data_dir, "ticket_updates").select(columns),
    )


def stream_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each ticket with any version that exceeds its SLA limit."""
    columns = [
        "ticket_id",
        *VERSION_ORDER,
        "created_at",
        "sla_plan",
        "resolution_time_hours",
    ]
    return _run_replay(
        tickets.track_breach_alerts,
        read_table(spark, data_dir, "ticket_updates").select(columns),
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notifications into one load request per write to the raw zone."""
    return _run_replay(
        notifications.track_load_requests, read_table(spark, data_dir, "upload_events")
    )


def stream_upload_event_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a notification followed each raw upload within 15 minutes, replaying both tables in time order."""
    lake = Lake.scratch(spark)
    uploads = read_table(spark, data_dir, "upload_files").select(
        *notifications.UPLOAD_COLUMNS
    )
    messages = read_table(spark, data_dir, "upload_events")
    for streams in zip(
        replay(
            uploads, batch_by_time(uploads, "uploaded_at", NUM_BATCHES), NUM_BATCHES
        ),
        replay(
            messages, batch_by_time(messages, "received_at", NUM_BATCHES), NUM_BATCHES
        ),
    ):
        result = notifications.track_missed_uploads(lake, *streams)
    return result


def stream_ticket_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the issue type and breach risk of each ticket opened after the export."""
    history = read_standardized(spark, data_dir)
    model_dirs = [
        train_and_save_model(model_cls, history)[1]
        for model_cls in (IssueTypeModel, BreachRiskModel)
    ]
    columns = [
        "ticket_id",
        *VERSION_ORDER,
        "created_at",
        *CATEGORY_COLUMNS,
        "initial_message",
    ]
    updates = read_table(spark, data_dir, "ticket_updates").select(columns)
    return _run_replay(
        lambda lake, stream: triage.track_triage(lake, stream, history, *model_dirs),
        updates,
    )


def catalog_incremental_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query per-plan counts from a merged and an appended table after rebuilding the catalog from storage."""
    lake = Lake.scratch(spark)
    merge.store_by_month(lake, read_table(spark, data_dir, "tickets"), "merged")
    for batch in split_by_time(
        read_table(spark, data_dir, "ticket_updates"), "arrived_at", NUM_BATCHES
    ):
        merge.merge_updates(lake, batch, "merged")
    uploads = read_table(spark, data_dir, "upload_files")
    for stream in replay(uploads, batch_by_hash(uploads, NUM_BATCHES), NUM_BATCHES):
        ingest.append_uploads(lake, stream, "appended")

    lake.catalog.drop()
    register_all_tables(lake)
    table_names = map(lake.catalog.processed_name, ("merged", "appended"))
    counts = (
        spark.sql(
            _PLAN_COUNTS_SQL, {"shown": name.partition(".")[2], "qualified": name}
        )
        for name in table_names
    )
    return DataFrame.union(*counts)
