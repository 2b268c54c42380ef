"""Data quality reports over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.lake import Lake
from ticketmill.quality import (
    categories,
    profiles,
    repeats,
    rule_effects,
    updates,
    uploads,
)
from ticketmill.sources.notifications import route_notifications
from ticketmill.sources.tables import read_processed, read_table
from ticketmill.sources.uploads import current_uploads, zone_uploads


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each raw upload against the declared schema."""
    return uploads.check_headers(
        zone_uploads(read_table(spark, data_dir, "upload_files"))
    )


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw zone records that lose data when parsed, and write their fields to the quarantine table."""
    bad_records = uploads.find_bad_records(
        current_uploads(read_table(spark, data_dir, "upload_files"))
    )
    return (
        Lake.scratch(spark)
        .table("records", "quarantine")
        .replace(bad_records)
        .drop("fields")
    )


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload as outside the raw zone, replaced, empty, a copy or current."""
    return uploads.classify_uploads(read_table(spark, data_dir, "upload_files"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records read, rows written, defaults applied and unparseable timestamps per raw zone file."""
    files = current_uploads(read_table(spark, data_dir, "upload_files"))
    return uploads.reconcile_load(
        files, Lake.scratch(spark).path("processed", "by_source")
    )


def upload_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each notification record triggers a load."""
    records = route_notifications(read_table(spark, data_dir, "upload_events"))
    return records.select("event_id", "record_no", "bucket", "object_key", "action")


def upload_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw uploads with notifications, flagging missing notifications and missing files."""
    return uploads.reconcile_notifications(
        read_table(spark, data_dir, "upload_files"),
        read_table(spark, data_dir, "upload_events"),
    )


def notification_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily latency between raw uploads and the notifications that trigger their loads."""
    return uploads.notification_delays(read_table(spark, data_dir, "upload_events"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and lengths of every raw ticket column."""
    return profiles.profile_columns(read_table(spark, data_dir, "tickets"))


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the title-cased form of each raw value and which categories still have multiple spellings."""
    return categories.audit_spellings(read_table(spark, data_dir, "tickets"))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each category column."""
    return categories.monthly_drift(read_processed(spark, data_dir))


def rule_preset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets whose score or bucket would change under the documented rules."""
    return rule_effects.compare_presets(read_table(spark, data_dir, "tickets"))


def status_speed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets whose status, resolution hours and summary disagree on whether they are resolved."""
    return rule_effects.resolution_conflicts(read_processed(spark, data_dir))


def repeated_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ticket ids in the export and the columns in which their rows differ."""
    return repeats.summarize_duplicates(read_table(spark, data_dir, "tickets"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which tickets a merge of the updates would insert or update, and which columns would change."""
    return updates.preview_merge(
        read_processed(spark, data_dir), read_table(spark, data_dir, "ticket_updates")
    )


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, duplicate and out-of-order ticket versions per day."""
    return updates.lateness_by_day(read_table(spark, data_dir, "ticket_updates"))
