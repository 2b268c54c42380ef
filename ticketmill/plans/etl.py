"""The main batch job: transform a raw ticket export into the processed Parquet snapshot."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.transform import transform_tickets
from ticketmill.rules import AS_CODED, Rules
from ticketmill.session import configure
from ticketmill.sources import paths
from ticketmill.sources.csv_files import QUOTED_TEXT_OPTIONS, read_csv, read_export
from ticketmill.sources.sinks import write_parquet
from ticketmill.workspace import releasing_stages


def run_etl(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Rules = AS_CODED,
    source_format: str = "parquet",
    **options,
) -> DataFrame:
    """Transform the export at `source`, overwrite `target` with unpartitioned Parquet, and return the written rows.

    The tickets are read once and never shuffled. The job fails before modifying `target` if a required column
    is missing, or if overwriting `target` would destroy the input.

    Args:
        source_format: `csv`, or any self-describing format.
        options: Spark reader options. CSV needs them only for a non-standard dialect, such as `sep=";"`. Each file
            is then read by one task, unless `multiLine=False` is set, which requires fields without line breaks.
    """
    configure(spark)
    if paths.overlap(spark, source, target):
        raise ValueError(f"the output {target} overlaps the input {source}")
    with releasing_stages():
        if source_format != "csv":
            tickets = spark.read.load(source, source_format, **options)
        elif options:
            tickets = read_csv(spark, source, **(QUOTED_TEXT_OPTIONS | options))
        else:
            tickets = read_export(spark, source)
        return write_parquet(transform_tickets(tickets, rules), target)
