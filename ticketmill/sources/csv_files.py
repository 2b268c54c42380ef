"""Readers for CSV exports. An export is a file or a folder of files, and loading it is all-or-nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketmill.schema import TICKET_SCHEMA, MissingColumnsError
from ticketmill.sources import paths
from ticketmill.sources.csv_records import (
    header_names,
    loadable,
    read_records,
    rejected,
    text_schema,
)
from ticketmill.sources.object_store import (
    PIECE_BYTES,
    read_objects,
    read_zone,
    visible_files,
    with_heads,
)

# Reader options for files whose quoted fields contain line breaks and doubled quotes.
QUOTED_TEXT_OPTIONS = {"multiLine": True, "escape": '"'}

# Without an explicit format, schema inference parses ticket ids such as `T12` as times on the current date.
_TIMESTAMP_INFERENCE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS][XXX]"
}


def read_export(
    spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read tickets from standard CSV, plain or gzip, splitting large files across tasks as in the raw zone.

    Declared columns get their declared types and all others are read as strings. Column names are lowercased.
    Empty files and files whose names start with `_` or `.` are ignored.

    Raises:
        FileNotFoundError: if no files are found.
        MissingColumnsError: if any file is missing a required column.
        ValueError: if any file cannot be read.
    """
    is_folder = paths.is_folder(spark, path)
    root = path if is_folder else paths.qualified(spark, path).rpartition("/")[0]
    listing = with_heads(visible_files(spark, root, path).where("size > 0"), root)
    if invalid_file := rejected(listing).first():
        if invalid_file.problem:
            raise ValueError(f"{invalid_file.object_key}: {invalid_file.problem}")
        raise MissingColumnsError(invalid_file.missing_columns.split(","))
    if not (column_names := [name for name in header_names(listing) if name]):
        raise FileNotFoundError(f"{path} holds no export")
    if is_folder:
        chunks = read_zone(listing, root, "", loadable, piece_bytes)
    else:
        chunks = read_objects(listing, root, piece_bytes=piece_bytes)
    return read_records(chunks.select("content"), text_schema(column_names))


def header_schema(
    spark: SparkSession, path: str, schema: StructType = TICKET_SCHEMA, **options
) -> StructType:
    """Build a schema in header order, with types from `schema` or string by default. Reads only the header."""
    return text_schema(
        spark.read.options(**options).csv(path, header=True).columns, schema
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType = TICKET_SCHEMA, **options
) -> DataFrame:
    """Read any CSV dialect with Spark's built-in reader, applying the column types declared in `schema`.

    Spark applies a schema by position, so this passes it the `header_schema`. A file with a different header
    fails the read instead of populating the wrong columns.
    """
    read_schema = header_schema(spark, path, schema, **options)
    return spark.read.options(**options).csv(
        path, read_schema, header=True, enforceSchema=False
    )


def infer_csv_schema(spark: SparkSession, path: str, **options) -> StructType:
    """Infer the CSV schema with a full scan of the data."""
    return (
        spark.read.options(**(_TIMESTAMP_INFERENCE_OPTIONS | options))
        .csv(path, header=True, inferSchema=True)
        .schema
    )
