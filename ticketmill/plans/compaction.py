"""Incremental appends and periodic small-file compaction for the arrivals table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.transform import transform_tickets
from ticketmill.plans.steps import CheckFailed
from ticketmill.rules import AS_CODED, Rules
from ticketmill.sources import paths
from ticketmill.sources.snapshots import SnapshotTable

TARGET_FILE_BYTES = 256 << 20

# Keep a few files even for a small table, so that time filters benefit from data skipping.
MIN_FILES = 4


def append_arrivals(
    table: SnapshotTable, updates: DataFrame, rules: Rules = AS_CODED
) -> None:
    """Append processed ticket versions to the table, in separate files per arrival date."""
    table.append(transform_tickets(updates, rules), separate_by=F.to_date("arrived_at"))


def compact(
    table: SnapshotTable,
    order_by: str = "created_at",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite the table into files of about `target_file_bytes`, range-partitioned by `order_by`.

    The new files are committed atomically after their row count is validated against the old files.
    A partitioned table keeps its partitioning and is sorted within each partition.
    """
    df, head = table.read(), table.head()
    table_bytes = sum(
        paths.total_bytes(table.spark, location) for location in table.locations()
    )
    num_files = max(
        math.ceil(table_bytes / target_file_bytes),
        min(MIN_FILES, len(df.inputFiles()) - 1),
        1,
    )

    # Break ties by original row position, so that a skewed timestamp, or null, can span multiple files.
    sort_cols = [head.partition_by, order_by] if head.partition_by else [order_by]
    with_row_id = df.withColumn("_place", F.monotonically_increasing_id())
    ordered = (
        with_row_id.repartitionByRange(num_files, *sort_cols, "_place")
        .sortWithinPartitions(*sort_cols)
        .drop("_place")
    )

    def validate_row_count(written: DataFrame) -> None:
        input_count = df.count()
        output_count = written.count()
        if input_count != output_count:
            raise CheckFailed(
                f"compaction read {input_count} rows but wrote {output_count}"
            )

    return table.replace(ordered, head.partition_by, head.label, validate_row_count)
