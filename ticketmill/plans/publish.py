"""Publish processed tickets to the catalog so that readers only ever see complete snapshots."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ticketmill.lake import Lake
from ticketmill.operators.transform import transform_tickets
from ticketmill.plans.steps import step
from ticketmill.session import settings_applied
from ticketmill.sources import paths
from ticketmill.sources.csv_files import QUOTED_TEXT_OPTIONS, header_schema, read_export
from ticketmill.sources.sinks import (
    LARGE_PARTITION_WRITE_CONF,
    group_for_folders,
    detect_large_partitions,
)
from ticketmill.workspace import releasing_stages

# Markers that Spark writes to the output directory of a completed batch write or a streaming file sink.
_COMPLETION_MARKERS = {"_SUCCESS", "_spark_metadata"}

# Declares the schema of a streaming output directory before it contains any data files.
_SCHEMA_FILE = "_schema.json"


def publish(
    lake: Lake,
    name: str,
    df: DataFrame,
    partition_by: str | None = None,
    run_id: str | None = None,
    check: Callable[[DataFrame], None] | None = None,
    rereadable: bool = False,
) -> DataFrame:
    """Write `df` as a new snapshot, register it as `processed_<name>`, and return the registered table.

    Args:
        partition_by: The partition column. Must not contain nulls.
        run_id: Identifies the input. A retry with the same ID skips a write that already completed.
        check: Validates the written rows, and raises to abort publishing.
        rereadable: Whether `df` is deterministic and cheap to recompute, like a projection of Parquet files. If so,
            large partitions are written directly from the scan, and only the remaining rows are shuffled.

    Raises:
        StepFailed: If the `write` or `catalog output` step fails. Readers still see the previous snapshot.
    """
    table = lake.table(name)
    with step("write"):
        if run_id is None or not table.has_label(run_id):
            output_df, conf = (
                _prepare_partitioned_write(df, partition_by, rereadable)
                if partition_by
                else (df, {})
            )
            with settings_applied(lake.spark, conf):
                table.replace(output_df, partition_by, run_id, check)
    with step("catalog output"):
        return register_processed_table(lake, name)


def register_processed_table(lake: Lake, name: str) -> DataFrame:
    """Register the table's current data as `processed_<name>`, using only what is in storage, and return it.

    No data is copied, even if it spans multiple directories. New sessions use this to rediscover their tables.
    """
    table, catalog = lake.table(name), lake.catalog
    if (head := table.head()) is None:
        schema_path = paths.join(table.path, _SCHEMA_FILE)
        if not paths.exists(lake.spark, schema_path):
            return catalog.register_processed(name, table.path)
        schema = StructType.fromJson(
            json.loads(paths.read_text(lake.spark, schema_path))
        )
        return catalog.register_processed(name, table.path, schema)
    schema = StructType.fromJson(head.schema)
    if head.partition_by:
        return catalog.register_partitioned(
            name, table.partitions(), schema, head.partition_by
        )
    return catalog.register_folders(name, table.locations(), schema, head.keys)


def declare_schema(lake: Lake, name: str, schema: StructType) -> None:
    """Save a schema so that `register_processed_table` can register the directory `processed/<name>` while empty."""
    if not paths.exists(
        lake.spark, schema_path := lake.path("processed", name, _SCHEMA_FILE)
    ):
        paths.create_text(lake.spark, schema_path, schema.toNullable().json())


def register_raw_table(lake: Lake, name: str) -> DataFrame:
    """Register the most recently parsed upload records as `raw_<name>`."""
    (location,) = lake.table(name, "parsed").locations()
    return lake.catalog.register_raw(name, location, "parquet")


def register_all_tables(lake: Lake) -> None:
    """Register all of the lake's raw and processed tables in the catalog."""
    for name in paths.list_names(lake.spark, lake.path("parsed")):
        if lake.table(name, "parsed").exists():
            register_raw_table(lake, name)
    for name in paths.list_names(lake.spark, lake.path("processed")):
        table = lake.table(name)
        if table.exists() or _COMPLETION_MARKERS.intersection(
            paths.list_names(lake.spark, table.path)
        ):
            register_processed_table(lake, name)


def run_gated_publish(
    lake: Lake,
    source: str,
    name: str = "tickets",
    transform: Callable[[DataFrame], DataFrame] = transform_tickets,
    source_format: str = "parquet",
    partition_by: str | None = None,
    run_id: str | None = None,
    **options,
) -> DataFrame:
    """Register the export at `source` as `raw_<name>`, transform it, and publish it as `processed_<name>`.

    Each step runs only if the previous one succeeded. CSV is read with the declared types. Standard CSV must have the
    required columns and is first parsed into `parsed/<name>`, with large files split across tasks. If reader `options`
    specify another dialect, the files are registered in place and each is read by a single task.

    Raises:
        StepFailed: If the `catalog input`, `transform`, `write` or `catalog output` step fails.
    """
    if any(
        paths.overlap(lake.spark, source, lake.table(name, zone).path)
        for zone in ("parsed", "processed")
    ):
        raise ValueError(f"the input {source} overlaps the job's own output")
    with step("catalog input"):
        if source_format == "csv" and not options:
            raw = _catalog_standard_csv(lake, name, source, run_id)
        else:
            options = (
                {"recursiveFileLookup": True}
                | (QUOTED_TEXT_OPTIONS if source_format == "csv" else {})
                | options
            )
            schema = (
                header_schema(lake.spark, source, **options)
                if source_format == "csv"
                else None
            )
            raw = lake.catalog.register_raw(
                name, source, source_format, schema, **options
            )
    with step("transform"):
        processed = transform(raw)
    return publish(lake, name, processed, partition_by, run_id)


def _prepare_partitioned_write(
    df: DataFrame, column: str, rereadable: bool
) -> tuple[DataFrame, dict[str, str]]:
    """Repartition `df` so that small partitions get few files, and return it with the Spark config for the write."""
    is_large = detect_large_partitions(df, [column]) if rereadable else None
    if is_large is None:
        return group_for_folders(df, [column]), {}
    return (
        df.where(is_large).union(group_for_folders(df.where(~is_large), [column])),
        LARGE_PARTITION_WRITE_CONF,
    )


def _catalog_standard_csv(
    lake: Lake, name: str, source: str, run_id: str | None
) -> DataFrame:
    parsed_table = lake.table(name, "parsed")
    if run_id is None or not parsed_table.has_label(run_id):
        with releasing_stages():
            parsed_table.replace(read_export(lake.spark, source), label=run_id)
    return register_raw_table(lake, name)
