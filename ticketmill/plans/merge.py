"""Store processed tickets partitioned by creation month, and upsert later ticket versions.

Most updates affect recent tickets, so a merge rewrites only a few partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.lake import Lake
from ticketmill.operators.joins import can_broadcast, join_lookup, with_may_match
from ticketmill.operators.transform import transform_tickets
from ticketmill.operators.versions import get_latest_versions
from ticketmill.plans.publish import register_processed_table
from ticketmill.rules import AS_CODED, Rules
from ticketmill.schema import VERSION_ORDER
from ticketmill.session import settings_applied
from ticketmill.sources.sinks import group_for_folders
from ticketmill.sources.snapshots import SnapshotTable
from ticketmill.workspace import StagedDataset, stage, stage_result

MONTH_COLUMN = "created_month"
UNKNOWN_MONTH = "unknown"
TABLE_NAME = "tickets_by_month"

# Each task writes only a few months, so it can keep one file open per month. Spark sorts only beyond this limit.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def store_by_month(
    lake: Lake, tickets: DataFrame, name: str = TABLE_NAME, rules: Rules = AS_CODED
) -> DataFrame:
    """Initialize `processed_<name>` from a full export. Its rows are unversioned, so any update counts as newer."""
    null_version = {
        "exported_at": F.lit(None).cast("timestamp"),
        "update_id": F.lit(None).cast("long"),
    }
    processed = _with_month(transform_tickets(tickets, rules).withColumns(null_version))
    with settings_applied(lake.spark, _CONCURRENT_WRITER_CONF):
        lake.table(name).replace(
            group_for_folders(processed, [MONTH_COLUMN]), MONTH_COLUMN
        )
    return register_processed_table(lake, name)


def merge_updates(
    lake: Lake, updates: DataFrame, name: str = TABLE_NAME, rules: Rules = AS_CODED
) -> DataFrame:
    """Upsert each ticket's latest version, replacing all of its existing rows only if it is strictly newer.

    Batches can therefore be replayed or arrive out of order. The merge is one atomic commit, after which
    `processed_<name>` points to the result. Updates without a ticket ID go to `quarantine/<name>`.

    Returns:
        One row per month with `rows_before`, `rows_removed`, `rows_added`, and whether it was `rewritten`.
    """
    _quarantine(
        lake.table(name, "quarantine"), updates.where(F.col("ticket_id").isNull())
    )
    changes = stage_result(
        lake.spark,
        lambda: _upsert_versions(lake.table(name), transform_tickets(updates, rules)),
    )
    register_processed_table(lake, name)
    return changes.rows


def _upsert_versions(table: SnapshotTable, versions: DataFrame) -> DataFrame:
    existing = table.read()
    latest = stage(get_latest_versions(_with_month(versions).select(*existing.columns)))
    upserts = _filter_newer_than_stored(latest, existing)

    # The number of months is bounded, so the affected ones can be collected for a partition filter.
    changes = stage(_summarize_month_changes(existing, upserts.rows)).rows
    if affected_months := [
        row[MONTH_COLUMN] for row in changes.where("rewritten").collect()
    ]:
        added = upserts.rows.drop("replaces")
        replaced_ids = upserts.where("size(replaces) > 0").select("ticket_id")
        affected = existing.where(F.col(MONTH_COLUMN).isin(affected_months))
        # Existing rows are already partitioned by month, so only new rows and possible matches are shuffled.
        if can_broadcast(replaced_ids):
            retained = join_lookup(affected, replaced_ids, ["ticket_id"], "left_anti")
        else:
            flagged = with_may_match(affected, replaced_ids, ["ticket_id"])
            retained, candidates = (
                flagged.where(cond).drop("may_match")
                for cond in ("NOT may_match", "may_match")
            )
            added = added.unionByName(
                join_lookup(candidates, replaced_ids, ["ticket_id"], "left_anti")
            )
        with settings_applied(table.spark, _CONCURRENT_WRITER_CONF):
            table.replace_partitions(
                group_for_folders(added, [MONTH_COLUMN]).unionByName(retained),
                affected_months,
            )
    return changes


def _with_month(processed: DataFrame) -> DataFrame:
    return processed.withColumn(
        MONTH_COLUMN,
        F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(UNKNOWN_MONTH)),
    )


def _filter_newer_than_stored(
    newest: StagedDataset, existing: DataFrame
) -> StagedDataset:
    """Return the versions to upsert, with a `replaces` column listing the months and row counts that each replaces.

    This is the only full-table scan of ticket IDs, and it keeps only the IDs in the batch.
    """
    version = F.struct(*VERSION_ORDER)
    existing_ids = existing.select("ticket_id", MONTH_COLUMN, version.alias("stored"))
    if not can_broadcast(batch_ids := newest.select("ticket_id")):
        existing_ids = with_may_match(existing_ids, batch_ids, ["ticket_id"]).where(
            "may_match"
        )
    per_month = join_lookup(
        existing_ids, batch_ids, ["ticket_id"], "left_semi"
    ).groupBy("ticket_id", MONTH_COLUMN)
    matches = (
        per_month.agg(F.count("*").alias("rows"), F.max("stored").alias("stored"))
        .groupBy("ticket_id")
        .agg(
            F.collect_list(F.struct(MONTH_COLUMN, "rows")).alias("replaces"),
            F.max("stored").alias("stored"),
        )
    )
    # Unversioned rows have null version fields, which compare lower than any other version.
    upserts = newest.rows.join(matches, "ticket_id", "left").where(
        F.isnull("stored") | (version > F.col("stored"))
    )
    return stage(
        upserts.select(
            *existing.columns, F.coalesce("replaces", F.array()).alias("replaces")
        )
    )


def _summarize_month_changes(existing: DataFrame, upserts: DataFrame) -> DataFrame:
    """Count existing, removed and added rows per month. Needs only per-partition row counts from `existing`."""
    before = existing.select(MONTH_COLUMN, F.lit(1).alias("rows_before"))
    removed = upserts.select(F.inline("replaces").alias(MONTH_COLUMN, "rows_removed"))
    added = upserts.select(MONTH_COLUMN, F.lit(1).alias("rows_added"))
    df = before.unionByName(removed, allowMissingColumns=True).unionByName(
        added, allowMissingColumns=True
    )
    counts = df.groupBy(MONTH_COLUMN).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in df.columns[1:])
    )
    return counts.withColumn(
        "rewritten", F.col("rows_removed") + F.col("rows_added") > 0
    )


def _quarantine(quarantine_table: SnapshotTable, updates: DataFrame) -> None:
    """Append deduplicated updates to the quarantine table, skipping any already there from an earlier merge."""
    new_updates = updates.distinct()
    if quarantine_table.exists():
        new_updates = new_updates.join(
            quarantine_table.read(), "update_id", "left_anti"
        ).select(*updates.columns)
    quarantine_table.append(new_updates)
