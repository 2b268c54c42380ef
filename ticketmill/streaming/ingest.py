"""Incremental ingestion of uploads. Both append and refresh modes parse and transform each upload only once.

An *upload* has an `upload_id`, `object_key`, `uploaded_at` and `content`. Uploads arrive either as a stream of such
rows, or as files discovered in the raw zone.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.object_keys import RAW_PREFIX
from ticketmill.lake import Lake
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.transform import transform_tickets
from ticketmill.operators.versions import last_per_key
from ticketmill.plans.publish import register_processed_table, declare_schema, publish
from ticketmill.plans.raw_zone import (
    LoadResult,
    ParsedFileCache,
    quarantine_rejected_files,
    validate_input_prefix,
)
from ticketmill.rules import AS_CODED, Rules
from ticketmill.schema import UPLOAD_ORDER, no_rows
from ticketmill.sources.csv_records import loadable, read_records, rejected, with_header
from ticketmill.sources.object_store import list_entries
from ticketmill.sources.uploads import zone_uploads
from ticketmill.streaming.runner import build_append_writer, read_appended, run_streams
from ticketmill.workspace import releasing_stages


def append_uploads(
    lake: Lake,
    uploads: DataFrame,
    name: str = "appended",
    prefix: str = RAW_PREFIX,
    rules: Rules = AS_CODED,
    every: str | None = None,
) -> LoadResult:
    """Append the processed records of each upload under the prefix to `processed/<name>`, exactly once.

    Re-uploading an existing key also appends its rows. After each batch, `processed_<name>` exposes all rows so far.
    Rejected uploads are written to `quarantine/<name>`.
    """
    raw_uploads = zone_uploads(uploads, prefix)
    processed = _process_uploads(raw_uploads, rules)
    rejects = rejected(raw_uploads)
    target_path = lake.path("processed", name)
    quarantine_path = lake.path("quarantine", name)
    writers = {
        name: build_append_writer(processed, target_path),
        f"{name}_quarantine": build_append_writer(rejects, quarantine_path),
    }
    declare_schema(lake, name, processed.schema)
    run_streams(lake, writers, lambda: register_processed_table(lake, name), every)
    return LoadResult(
        read_appended(processed, target_path),
        read_appended(rejects, quarantine_path).distinct(),
    )


def refresh_on_uploads(
    lake: Lake,
    uploads: DataFrame,
    name: str = "tickets",
    prefix: str = RAW_PREFIX,
    rules: Rules = AS_CODED,
    every: str | None = None,
) -> LoadResult:
    """Republish `processed_<name>` from the latest upload per key after every batch that contains a raw upload.

    The stream appends each upload's records and a metadata row for the upload to a journal in a single commit.
    Each snapshot is built from the journal, excluding the records of superseded uploads.
    """
    raw_uploads = zone_uploads(uploads, prefix)
    processed = _process_uploads(raw_uploads, rules)
    metadata = with_header(raw_uploads).drop("content")
    journal = processed.withColumn("kind", F.lit("record")).unionByName(
        metadata.withColumn("kind", F.lit("upload")), allowMissingColumns=True
    )
    journal_path = lake.path("checkpoints", f"{name}_journal")

    def read_journal(kind: str, template_df: DataFrame) -> DataFrame:
        return (
            read_appended(journal, journal_path)
            .where(F.col("kind") == kind)
            .select(*template_df.columns)
        )

    def rebuild_snapshot() -> None:
        # Read the uploads first so that all their records are present. Later uploads go into the next snapshot.
        known_uploads = read_journal("upload", metadata)
        records = read_journal("record", processed)
        if count := known_uploads.count():
            _publish_idempotently(
                lake,
                name,
                f"{count} uploads",
                lambda: _filter_to_current_uploads(records, known_uploads),
            )

    run_streams(
        lake,
        {name: build_append_writer(journal, journal_path).partitionBy("kind")},
        rebuild_snapshot,
        every,
    )
    snapshot = _published(lake, name, processed.drop("upload_id"))
    return LoadResult(snapshot, rejected(read_journal("upload", metadata)).distinct())


def ingest_raw_zone(
    lake: Lake,
    mode: str = "refresh",
    name: str = "tickets",
    prefix: str = RAW_PREFIX,
    rules: Rules = AS_CODED,
) -> LoadResult:
    """Load the files that have landed under the prefix since the last call, in `refresh` or `append` mode.

    Spark's file source would miss names that start with `_` and overwritten files, so this lists the zone and reads
    only files with a new key, size or modification time. `append` adds their rows to `processed_<name>`.
    `refresh` publishes a snapshot of exactly the current files, if they have changed; nothing is published for a zone
    that has never contained a file.
    """
    if mode not in ("refresh", "append"):
        raise ValueError(f"unknown mode {mode!r}; expected 'refresh' or 'append'")
    validate_input_prefix(prefix)
    records_table = (
        lake.table(name)
        if mode == "append"
        else lake.table(f"{name}_records", "checkpoints")
    )
    cache = ParsedFileCache(
        lake.root, records_table, lake.table(f"{name}_{mode}_files", "checkpoints")
    )
    with releasing_stages():
        entries = list_entries(lake.spark, lake.root, prefix)
        current_files = cache.take_in(
            entries, lambda raw_df: transform_tickets(raw_df.drop("object_key"), rules)
        )
        if mode == "refresh" and not cache.files.read().isEmpty():
            count, digest = current_files.rows.agg(
                F.count("*"), F.bit_xor("upload_id")
            ).first()
            _publish_idempotently(
                lake,
                name,
                f"{count} files, {digest}",
                lambda: cache.records_of(current_files),
            )
        rejects = quarantine_rejected_files(lake, name, cache.files_of(current_files))
    return LoadResult(
        _published(lake, name, records_table.read().drop("upload_id")), rejects
    )


def _publish_idempotently(
    lake: Lake, name: str, run_id: str, build_snapshot: Callable[[], DataFrame]
) -> None:
    """Publish once per `run_id`. Progress is tracked separately because other jobs may also publish to the table."""
    progress_table = lake.table(f"{name}_published", "checkpoints")
    if not progress_table.has_label(run_id):
        publish(lake, name, build_snapshot(), run_id=run_id)
        progress_table.replace(lake.spark.range(0), label=run_id)


def _published(lake: Lake, name: str, template_df: DataFrame) -> DataFrame:
    return (
        register_processed_table(lake, name)
        if lake.table(name).exists()
        else no_rows(lake.spark, template_df.schema)
    )


def _filter_to_current_uploads(
    records: DataFrame, known_uploads: DataFrame
) -> DataFrame:
    current_ids = last_per_key(known_uploads, ["object_key"], UPLOAD_ORDER).select(
        "upload_id"
    )
    return join_lookup(records, current_ids, ["upload_id"], "left_semi").drop(
        "upload_id"
    )


def _process_uploads(uploads: DataFrame, rules: Rules) -> DataFrame:
    return transform_tickets(
        read_records(loadable(uploads.select("upload_id", "content"))), rules
    )
