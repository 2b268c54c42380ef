"""Erase customer records from the raw zone and its snapshot, so that later loads cannot restore them."""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions import csv_text
from ticketmill.functions.object_keys import RAW_PREFIX
from ticketmill.lake import OUTPUT_ZONES, Lake
from ticketmill.operators.joins import join_lookup
from ticketmill.plans.raw_zone import load_raw_zone, validate_input_prefix
from ticketmill.plans.steps import step
from ticketmill.rules import AS_CODED, Rules
from ticketmill.sources import paths
from ticketmill.sources.csv_records import split_named_records, with_header
from ticketmill.sources.object_store import (
    list_objects,
    read_objects,
    read_zone,
    rewrite_objects,
)
from ticketmill.workspace import StagedDataset, stage, stage_result

_STAGING_DIR = "checkpoints/erasure_drafts"

# Maps each byte to one character, so retained records are preserved byte for byte even if they aren't valid UTF-8.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class ErasureResult:
    """The result of a customer erasure.

    Attributes:
        files: One row per raw `object_key`, with `searchable` (whether the file has a `customer_id` column),
            `records_removed`, `records_left`, and `rows_left` (its remaining rows in the snapshot).
        not_searched: Paths of other jobs' output and of staging files left by an interrupted erasure. These may still
            contain the customers' data and must be rebuilt or deleted.
    """

    files: DataFrame
    not_searched: list[str]


def erase_customers(
    lake: Lake,
    customers: Collection[str] | DataFrame,
    prefix: str = RAW_PREFIX,
    name: str = "snapshot",
    rules: Rules = AS_CODED,
    extra_columns: bool = False,
) -> ErasureResult:
    """Delete raw records whose `customer_id` exactly matches one of `customers`, then reload the snapshot.

    Only files with matching records are rewritten, including rejected files. Each is replaced atomically and keeps its
    key, compression, header and other records. An interrupted erasure loses no other data; rerun it to complete it.

    Raises:
        StepFailed: If the `find records`, `rewrite files` or `load` step fails.
    """
    validate_input_prefix(prefix)
    spark = lake.spark
    if not isinstance(customers, DataFrame):
        customers = spark.createDataFrame(
            pa.table({"customer_id": pa.array(list(customers), pa.string())})
        )

    def run_erasure() -> DataFrame:
        with step("find records"):
            customer_ids = stage(
                customers.select("customer_id", F.lit(True).alias("erased")).distinct()
            )
            listing = list_objects(spark, lake.root, prefix)
            counts = _count_records_to_remove(
                read_zone(listing, lake.root, prefix, _filter_searchable), customer_ids
            )
            search_results = stage(listing.join(counts, "object_key", "left")).rows
        with step("rewrite files"):
            parts = _read_retained_parts(
                search_results.where(F.col("records_removed") > 0),
                lake.root,
                customer_ids,
            )
            rewrite_objects(parts, ["start", "record_no"], lake.root, _STAGING_DIR)
        with step("load"):
            updated_listing = list_objects(spark, lake.root, prefix)
            options = {
                "with_source": True,
                "extra_columns": extra_columns,
                "listing": updated_listing,
            }
            snapshot = load_raw_zone(lake, prefix, name, rules, **options).processed
        return _build_erasure_report(
            lake.root, updated_listing, search_results, snapshot
        )

    report = stage_result(spark, run_erasure).rows
    staging_path = paths.join(lake.root, _STAGING_DIR)
    directories = *map(lake.path, OUTPUT_ZONES), staging_path
    stored_paths = [
        paths.join(parent, entry)
        for parent in directories
        for entry in paths.list_names(spark, parent)
    ]
    covered_paths = (
        lake.path("processed", name),
        lake.path("quarantine", f"{name}_files"),
        staging_path,
    )
    return ErasureResult(
        report, [path for path in stored_paths if path not in covered_paths]
    )


def _is_searchable() -> Column:
    return F.array_contains("header", "customer_id")


def _filter_searchable(files: DataFrame) -> DataFrame:
    return files.where(_is_searchable())


def _count_records_to_remove(
    splits: DataFrame, customer_ids: StagedDataset
) -> DataFrame:
    """Count total records and records matching `customer_ids` for each file that has records."""
    records, fields = split_named_records(splits, ["customer_id"])
    record_keys = records.select(
        "object_key", fields["customer_id"].alias("customer_id")
    )
    per_file = join_lookup(record_keys, customer_ids, ["customer_id"], "left").groupBy(
        "object_key"
    )
    return per_file.agg(
        F.count("*").alias("records_found"), F.count("erased").alias("records_removed")
    )


def _read_retained_parts(
    listing: DataFrame, root: str, customer_ids: StagedDataset
) -> DataFrame:
    """Return the header and retained records of each listed file as binary `text`, including line endings."""
    splits = with_header(
        read_objects(
            listing.withColumn("head_bytes", F.length("head")), root, ["head_bytes"]
        )
    )
    body = F.decode(
        F.substr(F.col("content").cast("binary"), F.col("head_bytes") + 1),
        _BYTE_PRESERVING_ENCODING,
    )
    records = splits.select(
        "*", F.posexplode(csv_text.records(body)).alias("record_no", "record")
    )
    id_field = F.get(
        csv_text.fields(F.col("record")),
        (F.array_position("header", "customer_id") - 1).cast("int"),
    )
    parts = records.select(
        "object_key",
        "compressed",
        "start",
        "record_no",
        F.encode(F.concat("record", F.lit("\r\n")), _BYTE_PRESERVING_ENCODING).alias(
            "text"
        ),
        F.encode(csv_text.parse_field(id_field), _BYTE_PRESERVING_ENCODING)
        .cast("string")
        .alias("customer_id"),
    )
    headers = listing.select("object_key", "compressed", F.col("head").alias("text"))
    retained = join_lookup(parts, customer_ids, ["customer_id"], "left_anti").drop(
        "customer_id"
    )
    return headers.unionByName(retained, allowMissingColumns=True)


def _build_erasure_report(
    root: str, listing: DataFrame, search_results: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Report removed and remaining records per file. Files unchanged since the search are not read again."""
    version = F.struct("size", "modified")
    prior_counts = search_results.select(
        "object_key", version.alias("searched"), "records_found", "records_removed"
    )
    is_unchanged = (F.col("records_removed") == 0) & (version == F.col("searched"))
    # Use a sort-merge join: both sides grow with the object store and are far larger in memory than their staged files.
    joined = listing.join(prior_counts.hint("merge"), "object_key", "left")
    files = stage(
        joined.withColumn("records_left", F.when(is_unchanged, F.col("records_found")))
    ).rows

    splits = read_objects(files.where(F.isnull("records_left")), root)
    record_count = F.greatest(F.size(csv_text.records(F.col("content"))) - 1, F.lit(0))
    counts = (
        files.select(
            "object_key",
            _is_searchable().alias("searchable"),
            "records_removed",
            "records_left",
        )
        .unionByName(
            splits.select("object_key", record_count.alias("records_left")),
            allowMissingColumns=True,
        )
        .unionByName(
            snapshot.select("object_key", F.lit(1).alias("rows_left")),
            allowMissingColumns=True,
        )
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("records_removed", "records_left", "rows_left")
    )
    per_file = counts.groupBy("object_key").agg(
        F.max("searchable").alias("searchable"), *totals
    )
    # The load may have read a file that arrived after the listing was taken.
    return per_file.dropna(subset="searchable")
