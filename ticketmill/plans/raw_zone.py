"""Load CSV files uploaded to the raw zone, on a schedule or in response to notifications."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ticketmill.functions.object_keys import RAW_PREFIX
from ticketmill.lake import OUTPUT_ZONES, Lake
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.transform import transform_tickets
from ticketmill.plans.publish import (
    register_processed_table,
    register_raw_table,
    publish,
)
from ticketmill.plans.steps import step
from ticketmill.rules import AS_CODED, Rules
from ticketmill.schema import FEATURE_COLUMNS, TICKET_COLUMNS, TICKET_SCHEMA
from ticketmill.sources.csv_records import (
    header_names,
    loadable,
    read_records,
    rejected,
    text_schema,
)
from ticketmill.sources.csv_schemas import infer_merged_schema
from ticketmill.sources.notifications import notified_uploads
from ticketmill.sources.object_store import (
    find_entries,
    list_objects,
    read_objects,
    read_zone,
    with_heads,
)
from ticketmill.sources.sinks import write_parquet
from ticketmill.sources.snapshots import SnapshotTable
from ticketmill.workspace import StagedDataset, releasing_stages, stage

SOURCE_COLUMNS = ("object_key", "compressed")


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the `processed` rows, and the `rejected` files with their missing columns."""

    processed: DataFrame
    rejected: DataFrame


def load_raw_zone(
    lake: Lake,
    prefix: str = RAW_PREFIX,
    name: str = "snapshot",
    rules: Rules = AS_CODED,
    with_source: bool = False,
    extra_columns: bool = False,
    listing: DataFrame | None = None,
) -> LoadResult:
    """Transform all records under `prefix` and overwrite the unpartitioned table `processed_<name>`.

    Columns are mapped by each file's header, and gzip is detected from magic bytes. A file that is unreadable or
    lacks a required column is skipped entirely and recorded with its `reason` in `quarantine/<name>_files`.

    Args:
        with_source: Prepend the source file's `object_key` and `compressed` flag to each row.
        extra_columns: Keep additional columns from accepted files as strings; they are null for files without them.
        listing: A recent `list_objects` result for `prefix`, to avoid listing it again.
    """
    validate_input_prefix(prefix)
    source_columns = SOURCE_COLUMNS if with_source else ()
    with releasing_stages():
        if listing is None:
            listing = list_objects(lake.spark, lake.root, prefix)
        header_columns = header_names(loadable(listing)) if extra_columns else []
        extra_names = sorted(
            set(header_columns)
            - {"", *source_columns, *TICKET_COLUMNS, *FEATURE_COLUMNS}
        )
        files = read_zone(listing, lake.root, prefix, loadable).select(
            *source_columns, "content"
        )
        records = read_records(files, text_schema([*TICKET_COLUMNS, *extra_names]))
        write_parquet(transform_tickets(records, rules), lake.path("processed", name))
        return LoadResult(
            register_processed_table(lake, name),
            quarantine_rejected_files(lake, name, listing),
        )


@dataclass(frozen=True)
class ParsedFileCache:
    """A cache of the parsed `records` of every ingested file version, so that none is read twice.

    The `files` table tracks versions by `upload_id`, a hash of the object key, size and modification time.
    """

    root: str
    records: SnapshotTable
    files: SnapshotTable

    def take_in(
        self, entries: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> StagedDataset:
        """Append the transformed records of uncached `entries` exactly once, and return the IDs of all entries."""
        staged_entries = stage(entries.withColumn("upload_id", _upload_id()))
        new_entries = staged_entries.rows
        if self.files.exists():
            new_entries = new_entries.join(self.files.read(), "upload_id", "left_anti")
        listing = with_heads(new_entries, self.root).withColumn(
            "upload_id", _upload_id()
        )
        if not (self.files.exists() and listing.isEmpty()):
            pending = loadable(listing)
            # A failure between the two appends leaves records whose files are not yet in the `files` table.
            if self.records.versions().stop != self.files.versions().stop:
                pending = pending.join(
                    self.records.read().select("upload_id").distinct(),
                    "upload_id",
                    "left_anti",
                )
            splits = read_objects(stage(pending).rows, self.root, ["upload_id"])
            self.records.append(
                transform(
                    read_records(splits.select("upload_id", "object_key", "content"))
                )
            )
            self.files.append(listing.drop("head"))
        return staged_entries.select("upload_id")

    def records_of(self, ids: StagedDataset) -> DataFrame:
        return join_lookup(self.records.read(), ids, ["upload_id"], "left_semi").drop(
            "upload_id"
        )

    def files_of(self, ids: StagedDataset) -> DataFrame:
        return self.files.read().join(ids.rows, "upload_id", "left_semi")


def publish_notified(
    lake: Lake,
    messages: DataFrame,
    prefix: str = RAW_PREFIX,
    name: str = "uploads",
    rules: Rules = AS_CODED,
) -> LoadResult | None:
    """Register the files from all notifications so far as `raw_<name>`, and publish them as `processed_<name>`.

    The result does not depend on how messages are batched across calls. Each file is read once, even with duplicate
    notifications, and is reread only if it changes. If `messages` reference no existing file under `prefix`,
    nothing is published and None is returned.

    Raises:
        StepFailed: If the `find files`, `catalog input`, `transform`, `write` or `catalog output` step fails.
    """
    validate_input_prefix(prefix)
    key_table, records, files = (
        lake.table(f"{name}_{suffix}", "checkpoints")
        for suffix in ("keys", "parsed", "read")
    )
    cache = ParsedFileCache(lake.root, records, files)
    with releasing_stages():
        with step("find files"):
            batch_keys = stage(
                notified_uploads(messages, prefix).select("object_key").distinct()
            )
            if batch_keys.count:
                key_table.supersede(batch_keys.rows, ["object_key"])
            if find_entries(batch_keys.rows, lake.root).isEmpty():
                return None
        with step("catalog input"):
            upload_ids = cache.take_in(
                find_entries(key_table.read(), lake.root), lambda df: df
            )
            rejected_files = quarantine_rejected_files(
                lake, name, cache.files_of(upload_ids)
            )
            lake.table(name, "parsed").replace(cache.records_of(upload_ids))
            raw = register_raw_table(lake, name)
        with step("transform"):
            processed = transform_tickets(raw, rules)
        return LoadResult(publish(lake, name, processed), rejected_files)


def catalog_raw_files(lake: Lake, files: DataFrame, name: str = "uploads") -> DataFrame:
    """Infer a merged schema for all loadable `files`, and register their records with it as `raw_<name>`.

    The records are stored as Parquet because a CSV table would map each file's columns by position.
    Each run rescans all files and replaces the table.

    Args:
        files: Rows with `object_key` and `content`, from the object store or the upload archive.

    Returns:
        One row per column, with its name, type, file count and value count.
    """
    accepted = loadable(files)
    column_stats = stage(infer_merged_schema(accepted, "object_key")).rows
    fields = (
        column_stats.orderBy("column_no", "column_name")
        .select("column_name", "data_type")
        .collect()
    )
    types_by_ddl = {
        ddl: DataType.fromDDL(ddl) for ddl in {row.data_type for row in fields}
    }
    schema = StructType(
        [StructField(column, types_by_ddl[data_type]) for column, data_type in fields]
    )
    lake.table(name, "parsed").replace(
        read_records(accepted.select("header", "content"), schema or TICKET_SCHEMA)
    )
    register_raw_table(lake, name)
    return column_stats.drop("column_no")


def catalog_raw_folder(
    lake: Lake, prefix: str = RAW_PREFIX, name: str = "uploads"
) -> DataFrame:
    """Run `catalog_raw_files` on all files under `prefix`, including subdirectories."""
    validate_input_prefix(prefix)
    listing = list_objects(lake.spark, lake.root, prefix)
    return catalog_raw_files(
        lake, read_zone(listing, lake.root, prefix, loadable), name
    )


def quarantine_rejected_files(lake: Lake, name: str, listing: DataFrame) -> DataFrame:
    """Record the listed files that cannot be loaded in `quarantine/<name>_files`, and return them."""
    reason = F.coalesce("problem", F.lit("missing columns")).alias("reason")
    files = rejected(listing).select(
        "object_key", F.col("size").alias("size_bytes"), reason, "missing_columns"
    )
    return lake.table(f"{name}_files", "quarantine").replace(files)


def validate_input_prefix(prefix: str) -> None:
    """Raise `ValueError` if `prefix` overlaps an output zone, which would make jobs read their own output."""
    for zone in OUTPUT_ZONES:
        if f"{zone}/".startswith(prefix) or prefix.startswith(f"{zone}/"):
            raise ValueError(
                f"the prefix {prefix!r} would admit the jobs' own output in {zone}/"
            )


def _upload_id() -> Column:
    return F.xxhash64("object_key", "size", "modified")
