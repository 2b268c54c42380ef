"""Parse CSV file contents into rows, using each file's own header.

These functions take a `files` DataFrame: a `content` column holding a header and records, plus any
columns that identify the file, which are passed through to every record. A large file may be split
across several rows, each with a copy of the header (see `object_store.read_objects`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticketmill.functions import csv_text
from ticketmill.functions.value_types import try_parse_as
from ticketmill.schema import REQUIRED_COLUMNS, TICKET_SCHEMA


def with_header(files: DataFrame) -> DataFrame:
    """Add a `header` column with the file's lowercased column names, if not already present."""
    if "header" in files.columns:
        return files
    return files.withColumn("header", csv_text.header(F.col("content")))


def header_names(files: DataFrame) -> list[str]:
    """Return the distinct column names, ordered by their lowest position in any `header`."""
    min_positions = (
        files.select(F.posexplode("header").alias("place", "name"))
        .groupBy("name")
        .agg(F.min("place"))
    )
    return [
        name for name, _ in sorted(min_positions.collect(), key=lambda row: row[::-1])
    ]


def text_schema(
    names: Sequence[str], declared_schema: StructType = TICKET_SCHEMA
) -> StructType:
    """Build a schema for `names`, matching declared fields case-insensitively and defaulting to string."""
    fields_by_name = {field.name.lower(): field for field in declared_schema}
    return StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, StringType()))
            for name in names
        ]
    )


def missing_columns() -> Column:
    """Return the required ticket columns that are missing from `header`."""
    return csv_text.find_missing_columns(F.col("header"), REQUIRED_COLUMNS)


def loadable(files: DataFrame) -> DataFrame:
    """Return the files that have all required columns."""
    return with_header(files).where(F.size(missing_columns()) == 0)


def rejected(files: DataFrame) -> DataFrame:
    """Return the files that lack required columns, with comma-separated `missing_columns` and no content."""
    checked_files = with_header(files).withColumn(
        "missing_columns", F.array_join(missing_columns(), ",")
    )
    return checked_files.where(F.col("missing_columns") != "").drop("content", "header")


def split_records(files: DataFrame, keep_header: bool = False) -> DataFrame:
    """Explode files into one row per record, with `fields` and a 1-based `record_no`. The header is record 0."""
    records = files.select(
        "*",
        F.posexplode(csv_text.records(F.col("content"))).alias("record_no", "record"),
    )
    if not keep_header:
        records = records.where(F.col("record_no") > 0)
    return records.withColumn("fields", csv_text.fields(F.col("record"))).drop(
        "content", "record"
    )


def split_named_records(
    files: DataFrame, names: list[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the `split_records` rows and, for each column name, an expression for its string value.

    Column positions are resolved once per file; duplicate names resolve to the first occurrence.
    The value is null if the file lacks the column, the record is too short or the field is empty.
    """
    positions = F.transform(
        F.lit(names), lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    records = split_records(with_header(files).withColumn("places", positions))
    raw_cols = {
        name: csv_text.parse_field(F.get("fields", F.col("places")[i]))
        for i, name in enumerate(names)
    }
    return records, raw_cols


def read_records(files: DataFrame, schema: StructType = TICKET_SCHEMA) -> DataFrame:
    """Return one row per record: the file's identifying columns, then the schema's, matched by header name.

    Unknown columns and extra fields are ignored. Values that can't be parsed as their type become null.
    """
    id_cols = [name for name in files.columns if name not in ("content", "header")]
    records, raw_cols = split_named_records(files, schema.names)
    typed_cols = (
        try_parse_as(raw_cols[field.name], field.dataType.simpleString()).alias(
            field.name
        )
        for field in schema
    )
    return records.select(*id_cols, *typed_cols)
