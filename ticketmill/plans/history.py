"""Maintain the SCD Type 2 history of each ticket's status, priority and SLA plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.lake import Lake
from ticketmill.operators.cleaning import title_case
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.versions import drop_missing_ticket_ids, detect_state_changes
from ticketmill.operators.windows import min_after, sum_before
from ticketmill.schema import VERSION_ORDER
from ticketmill.workspace import stage

TRACKED_COLUMNS = ("status", "priority", "sla_plan")


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Return one row per state change in the cleaned versions, valid from its export time until the next change."""
    changes = detect_state_changes(versions, TRACKED_COLUMNS)
    numbered = changes.with_running(
        earlier=sum_before(F.lit(1)), valid_to=min_after("exported_at")
    ).rows()
    return numbered.select(
        "ticket_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "update_id",
        *TRACKED_COLUMNS,
        F.col("exported_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def update_history(
    lake: Lake, updates: DataFrame, name: str = "ticket_history"
) -> DataFrame:
    """Merge a batch of ticket versions into the history table and return the full table.

    A late-arriving version can turn a previously repeated state into a change. Every version is therefore also
    appended to the narrow log table `<name>_versions`, from which only the tickets in the batch are rebuilt.
    The update is idempotent, so an interrupted run can be recovered by rerunning its batch.
    """
    history = lake.table(name)
    version_log = lake.table(f"{name}_versions")
    versions = title_case(
        drop_missing_ticket_ids(updates).select(
            "ticket_id", *VERSION_ORDER, *TRACKED_COLUMNS
        ),
        TRACKED_COLUMNS,
    )
    version_log.append(versions)
    if not history.exists():
        return history.replace(build_validity_periods(version_log.read()))
    affected = join_lookup(
        version_log.read(),
        versions.select("ticket_id").distinct(),
        ["ticket_id"],
        "left_semi",
    )
    # A new version never reduces a ticket's period count, so the upsert replaces all of its existing periods.
    history.supersede(
        build_validity_periods(stage(affected).rows), ["ticket_id", "version_no"]
    )
    return history.read()
