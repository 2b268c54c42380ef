"""Upload archive audits: file classification, CSV validation, and load and notification reconciliation."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ticketmill.functions import csv_text
from ticketmill.functions.object_keys import RAW_PREFIX, in_zone
from ticketmill.functions.text import digest
from ticketmill.functions.times import parse_timestamp
from ticketmill.functions.value_types import try_parse_as
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.transform import transform_tickets
from ticketmill.schema import TICKET_COLUMNS, TICKET_SCHEMA, UPLOAD_ORDER
from ticketmill.sources.csv_records import (
    loadable,
    missing_columns,
    read_records,
    split_named_records,
    with_header,
)
from ticketmill.sources.notifications import notified_uploads
from ticketmill.sources.sinks import write_parquet
from ticketmill.sources.uploads import replaced_uploads, zone_uploads
from ticketmill.workspace import stage


def check_headers(uploads: DataFrame) -> DataFrame:
    """Check each upload's header against the declared schema for missing, unknown and reordered columns."""
    expected = F.lit(list(TICKET_COLUMNS))
    header = F.col("header")
    return with_header(uploads).select(
        "upload_id",
        "object_key",
        F.size(header).alias("column_count"),
        F.array_join(F.array_except(expected, header), ",").alias("missing_columns"),
        F.array_join(
            F.filter(header, lambda name: ~name.isin(*TICKET_COLUMNS)), ","
        ).alias("unknown_columns"),
        # array_intersect preserves the order of its first argument.
        (
            F.array_intersect(header, expected) != F.array_intersect(expected, header)
        ).alias("reordered"),
        (F.size(missing_columns()) == 0).alias("loadable"),
    )


def find_bad_records(uploads: DataFrame) -> DataFrame:
    """Return records in loadable uploads that lose data when parsed, with their `fields` and first failure `reason`.

    A record is `short` or `long` if its field count differs from the header's, and has a
    `bad_number` if a numeric column contains an unparseable value that would be loaded as null.
    """
    numeric_types = {
        field.name: field.dataType.simpleString()
        for field in TICKET_SCHEMA
        if field.dataType != StringType()
    }
    records, raw_values = split_named_records(
        loadable(uploads).withColumn("width", F.size("header")), list(numeric_types)
    )
    parse_failures = (
        value.isNotNull() & try_parse_as(value, numeric_types[name]).isNull()
        for name, value in raw_values.items()
    )
    field_count = F.size("fields")
    reason = (
        F.when(field_count < F.col("width"), "short")
        .when(field_count > F.col("width"), "long")
        .when(reduce(or_, parse_failures), "bad_number")
    )
    # Use explode instead of a filter: predicate pushdown would split the fields again for every condition.
    bad_records = records.withColumn(
        "reason", F.explode(F.array_compact(F.array(reason)))
    )
    return bad_records.select(
        "upload_id",
        F.col("record_no").cast("long"),
        "object_key",
        field_count.alias("field_count"),
        "reason",
        F.transform("fields", csv_text.unescape).alias("fields"),
    )


def classify_uploads(uploads: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Assign each upload a `verdict`: `outside`, `replaced`, `empty`, `copy` (with `copy_of`) or `current`.

    The content is scanned once to compute its size and digest; later steps use only that metadata.
    """
    metadata = stage(
        uploads.select(
            *UPLOAD_ORDER,
            "object_key",
            F.octet_length("content").cast("long").alias("size_bytes"),
            F.when(in_zone(prefix), digest("content")).alias("digest"),
        )
    ).rows
    replaced = replaced_uploads(zone_uploads(metadata, prefix)).withColumn(
        "replaced", F.lit(True)
    )
    flagged = join_lookup(metadata, replaced, ["upload_id"], "left")
    originals = (
        flagged.where(in_zone(prefix) & F.col("replaced").isNull())
        .groupBy("digest")
        .agg(
            F.min(F.struct(*UPLOAD_ORDER))["upload_id"].alias("original"),
            F.count("*").alias("files"),
        )
        .where(F.col("files") > 1)
    )
    status = (
        F.when(~in_zone(prefix), "outside")
        .when(F.col("replaced"), "replaced")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("original") != F.col("upload_id"), "copy")
        .otherwise("current")
    )
    return join_lookup(flagged, originals, ["digest"], "left").select(
        "upload_id",
        "object_key",
        "size_bytes",
        status.alias("verdict"),
        F.when(status == "copy", F.col("original")).alias("copy_of"),
    )


def reconcile_load(uploads: DataFrame, target_path: str) -> DataFrame:
    """Load the uploads into `target_path` and report source, target and cleaned-value counts per file.

    `records` is counted from the source files and `loaded` from the written rows, so the two are independent.
    """
    files = uploads.select("object_key", "upload_id", "content")
    records = read_records(loadable(files))
    created_at = F.col("created_at")
    cleaning_flags = {
        "regions_filled": F.isnull("region"),
        "summaries_filled": F.isnull("resolution_summary"),
        "hours_filled": F.isnull("resolution_time_hours"),
        "times_lost": created_at.isNotNull() & parse_timestamp(created_at).isNull(),
    }
    written = write_parquet(
        transform_tickets(records.withColumns(cleaning_flags)), target_path
    )
    target_counts = written.groupBy("upload_id").agg(
        F.count("*").alias("loaded"),
        *(F.count_if(name).alias(name) for name in cleaning_flags),
    )
    record_count = F.greatest(F.size(csv_text.records(F.col("content"))) - 1, F.lit(0))
    source_counts = files.select(
        "object_key", "upload_id", record_count.cast("long").alias("records")
    )
    return (
        source_counts.join(target_counts, "upload_id", "left")
        .fillna(0)
        .select(*source_counts.columns, "loaded", *cleaning_flags)
    )


def reconcile_notifications(
    uploads: DataFrame, messages: DataFrame, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Compare the upload count with the number of distinct write events for each object key under `prefix`."""
    writes = (
        notified_uploads(messages, prefix)
        .dropna(subset=["sequencer"])
        .groupBy("object_key", "sequencer")
        .count()
    )
    combined = writes.unionByName(
        zone_uploads(uploads, prefix).select("object_key", "upload_id"),
        allowMissingColumns=True,
    )
    counts = combined.groupBy("object_key").agg(
        F.count("upload_id").alias("uploads"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("deliveries"),
        F.count("sequencer").alias("notified"),
    )
    status = (
        F.when(F.col("uploads") == 0, "no_file")
        .when(F.col("notified") < F.col("uploads"), "missed")
        .when(F.col("notified") > F.col("uploads"), "surplus")
        .otherwise("ok")
    )
    return counts.withColumn("verdict", status)


def notification_delays(
    messages: DataFrame, prefix: str = RAW_PREFIX, slow_threshold_seconds: int = 900
) -> DataFrame:
    """Report daily write counts under `prefix` and the latency from write to first notification."""
    writes = (
        notified_uploads(messages, prefix)
        .dropna(subset=["sequencer", "written_at"])
        .groupBy("object_key", "sequencer")
        .agg(
            F.min("written_at").alias("written_at"),
            F.min("received_at").alias("received_at"),
        )
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("written_at")) / 1e6
    return writes.groupBy(F.to_date("written_at").alias("written_day")).agg(
        F.count("*").alias("writes"),
        F.count_if(delay > slow_threshold_seconds).alias("slow_writes"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
