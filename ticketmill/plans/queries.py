"""Batch jobs that read the input tables in `data_dir`, write to a scratch lake, and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.lake import Lake
from ticketmill.operators.batches import split_by_time
from ticketmill.operators.transform import transform_tickets
from ticketmill.plans import adhoc, merge
from ticketmill.plans.compaction import append_arrivals, compact
from ticketmill.plans.etl import run_etl
from ticketmill.plans.history import update_history
from ticketmill.plans.publish import publish
from ticketmill.plans.raw_zone import catalog_raw_files
from ticketmill.plans.star import DIMENSIONS, export_star
from ticketmill.plans.validation import validate_and_load
from ticketmill.quality.profiles import describe_table
from ticketmill.rules import CORRECTED, SLA_HOURS
from ticketmill.sources.csv_records import read_records
from ticketmill.sources.csv_schemas import infer_schema_per_file
from ticketmill.sources.sinks import write_parquet, write_partitioned
from ticketmill.sources.tables import read_processed, read_table, table_path
from ticketmill.sources.uploads import current_uploads, zone_uploads
from ticketmill.workspace import stage

MERGE_BATCHES = 3
HISTORY_BATCHES = 2


def _build_published_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    publish(lake, "tickets", read_processed(spark, data_dir))
    return lake


def ticket_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: clean every ticket, add five feature columns, and write an unpartitioned snapshot."""
    return run_etl(
        spark,
        table_path(data_dir, "tickets"),
        Lake.scratch(spark).path("processed", "snapshot"),
    )


def ticket_etl_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with the documented rules for sentiment and ratings."""
    return run_etl(
        spark,
        table_path(data_dir, "tickets"),
        Lake.scratch(spark).path("processed", "snapshot"),
        CORRECTED,
    )


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an unpartitioned snapshot of the export, then overwrite it so that only the ticket updates remain."""
    target = Lake.scratch(spark).path("processed", "snapshot")
    run_etl(spark, table_path(data_dir, "tickets"), target)
    return run_etl(spark, table_path(data_dir, "ticket_updates"), target)


def parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed tickets partitioned by region and read them back."""
    written = write_partitioned(
        read_processed(spark, data_dir),
        Lake.scratch(spark).path("processed", "by_region"),
    )
    return written.fillna("", ["region"])


def catalog_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw zone's records with an inferred schema and read them from the catalog."""
    lake = Lake.scratch(spark)
    catalog_raw_files(
        lake, current_uploads(read_table(spark, data_dir, "upload_files"))
    )
    return spark.table(lake.catalog.raw_name("uploads"))


def catalog_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed tickets and read them from the catalog, with the schema of the written files."""
    return publish(Lake.scratch(spark), "tickets", read_processed(spark, data_dir))


def region_partitioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed tickets partitioned by region, so that regional queries can prune partitions."""
    return publish(
        Lake.scratch(spark),
        "tickets",
        read_processed(spark, data_dir),
        partition_by="region",
        rereadable=True,
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every upload into the declared ticket schema, mapping columns by each file's header."""
    return read_records(
        read_table(spark, data_dir, "upload_files").select("upload_id", "content")
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw upload to reveal schema drift between files."""
    return infer_schema_per_file(
        zone_uploads(read_table(spark, data_dir, "upload_files")), "upload_id"
    )


def catalog_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the files in the raw zone and return their merged schema."""
    return catalog_raw_files(
        Lake.scratch(spark),
        current_uploads(read_table(spark, data_dir, "upload_files")),
    )


def catalog_processed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog columns after writing the export (run 1) and overwriting it with the wider updates (run 2)."""
    lake = Lake.scratch(spark)
    target = lake.path("processed", "snapshot")
    runs = []
    for run_no, source in enumerate(("tickets", "ticket_updates"), 1):
        write_parquet(transform_tickets(read_table(spark, data_dir, source)), target)
        columns = describe_table(lake.catalog.register_processed("tickets", target))
        runs.append(stage(columns.select(F.lit(run_no).alias("run_no"), "*")).rows)
    return DataFrame.unionByName(*runs)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published table with SQL for SLA breaches by plan."""
    return _build_published_lake(spark, data_dir).catalog.sql(adhoc.PLAN_BREACHES_SQL)


def export_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export SLA breaches by plan to the results zone as CSV and read them back."""
    return adhoc.run_sql(
        _build_published_lake(spark, data_dir),
        adhoc.PLAN_BREACHES_SQL,
        name="plan_breaches",
    )


def breach_list_sql_export(
    spark: SparkSession, data_dir: str, plan: str = "Platinum"
) -> DataFrame:
    """Select the tickets that breached one plan's SLA with parameterized SQL and export them as CSV."""
    params = {"plan": plan, "limit": SLA_HOURS[plan]}
    return adhoc.run_sql(
        _build_published_lake(spark, data_dir),
        adhoc.BREACH_LIST_SQL,
        params,
        "breach_list",
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = adhoc.RAW_AND_PROCESSED_SQL
) -> DataFrame:
    """Run an ad hoc SQL query against `processed_tickets` and `raw_uploads` and return the saved result."""
    lake = _build_published_lake(spark, data_dir)
    if "raw_uploads" in query.lower():
        catalog_raw_files(
            lake, current_uploads(read_table(spark, data_dir, "upload_files"))
        )
    return adhoc.run_sql(lake, query)


def ticket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ticket updates in batches, in arrival order, and return the resulting table."""
    lake = Lake.scratch(spark)
    merge.store_by_month(lake, read_table(spark, data_dir, "tickets"))
    for batch in split_by_time(
        read_table(spark, data_dir, "ticket_updates"), "arrived_at", MERGE_BATCHES
    ):
        merge.merge_updates(lake, batch)
    return lake.table(merge.TABLE_NAME).read().drop("exported_at", merge.MONTH_COLUMN)


def month_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ticket updates and summarize the changes to each month partition."""
    lake = Lake.scratch(spark)
    merge.store_by_month(lake, read_table(spark, data_dir, "tickets"))
    changes = merge.merge_updates(lake, read_table(spark, data_dir, "ticket_updates"))
    counts_after = (
        lake.table(merge.TABLE_NAME).read().groupBy(merge.MONTH_COLUMN).count()
    )
    return changes.join(counts_after, merge.MONTH_COLUMN, "left").select(
        merge.MONTH_COLUMN,
        "rows_before",
        "rows_removed",
        "rows_added",
        F.coalesce("count", F.lit(0)).alias("rows_after"),
        "rewritten",
    )


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status, priority and SLA plan history incrementally from batches in arrival order."""
    lake = Lake.scratch(spark)
    for batch in split_by_time(
        read_table(spark, data_dir, "ticket_updates"), "arrived_at", HISTORY_BATCHES
    ):
        history = update_history(lake, batch)
    return history


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and return the quarantined tickets with their rejection reasons."""
    result = validate_and_load(
        Lake.scratch(spark), read_table(spark, data_dir, "tickets")
    )
    return result.quarantined.select(
        "ticket_id", "created_at", "resolution_time_hours", "csat_score", "reasons"
    )


def processed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the processed updates as daily files, then compact them into a few time-ordered files."""
    table = Lake.scratch(spark).table("arrivals")
    append_arrivals(table, read_table(spark, data_dir, "ticket_updates"))
    return compact(table).drop("exported_at", "arrived_at")


def bi_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed tickets as a star schema and return the denormalized rows with their surrogate keys."""
    processed = read_processed(spark, data_dir)
    star = export_star(processed, Lake.scratch(spark).path("results", "star"))
    return star.joined().select(
        *processed.columns, *(f"{name}_key" for name in DIMENSIONS)
    )
