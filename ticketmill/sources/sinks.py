"""Writers for plain Parquet directories and query results. Each writer reads its output back and returns it."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from ticketmill.sources import paths
from ticketmill.sources.partition_folders import (
    encode_partition_values,
    decode_partition_values,
)

# RFC 4180 CSV with no whitespace trimming. Null is written as an empty field and an empty string as "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Cap on the number of large partitions (each open file uses memory), and the minimum fraction of rows to qualify.
_MAX_LARGE_PARTITIONS = 4
_LARGE_PARTITION_FRACTION = 0.02

# Lets a task write to all large partitions concurrently.
LARGE_PARTITION_WRITE_CONF = {
    # Spark sorts a task's remaining rows as soon as this many files are open.
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_LARGE_PARTITIONS + 1),
    # Each open file buffers a page and a dictionary per column, in memory that Spark cannot spill.
    "parquet.page.row.count.limit": "5000",
    "parquet.page.size": str(64 << 10),
    "parquet.dictionary.page.size": str(64 << 10),
}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory with unpartitioned Parquet files.

    A failed write leaves partial output; use a `SnapshotTable` when the write must be atomic.
    """
    _check_safe_to_overwrite(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_for_folders(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns to avoid small files, splitting skewed partitions.

    `repartition` would send each value to a single task, even one that accounts for a third of the rows.
    """
    return df.hint("rebalance", *partition_cols)


def detect_large_partitions(
    df: DataFrame, partition_cols: Sequence[str]
) -> Column | None:
    """Return a non-null predicate matching the few large partitions, or None if there are none.

    These are large enough for any task to fill a file, so their rows don't need `group_for_folders`. With
    `LARGE_PARTITION_WRITE_CONF`, they don't need sorting either.
    """
    partition_hash = F.xxhash64(*partition_cols)
    row_counts = df.select(partition_hash.alias("folder")).rollup("folder").count()
    top_counts = dict(
        row_counts.orderBy(F.desc("count"), "folder")
        .limit(_MAX_LARGE_PARTITIONS + 1)
        .collect()
    )
    total_rows = top_counts.pop(None, 0)
    large_partitions = [
        key
        for key, count in top_counts.items()
        if count >= _LARGE_PARTITION_FRACTION * total_rows
    ]
    return partition_hash.isin(large_partitions) if large_partitions else None


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ("region",)
) -> DataFrame:
    """Overwrite the directory with partitioned Parquet files. Spark reads an empty partition value back as null."""
    _check_safe_to_overwrite(df.sparkSession, path)
    encoded = encode_partition_values(
        group_for_folders(df, partition_cols), partition_cols
    )
    encoded.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_cols
    ).parquet(path, mode="overwrite")
    return decode_partition_values(
        df.sparkSession.read.schema(encoded.schema).parquet(path), partition_cols
    ).to(df.schema.toNullable())


def export_result(
    df: DataFrame, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Save a result to a new timestamped subdirectory, so earlier results are kept.

    Duplicate column names get a numeric suffix. In CSV, nested values are serialized as JSON.
    """
    path = paths.join(
        output_dir, f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    df = df.toDF(*_unique_names(df.columns))
    if file_format == "csv":
        df = df.select(
            *(_to_csv_column(df[i], field) for i, field in enumerate(df.schema))
        )
        # In a single-column result a null becomes a blank line, which readers skip, so pad with an empty column.
        padded = (
            df.select("*", F.lit(None).cast("string").alias(""))
            if len(df.columns) == 1
            else df
        )
        padded.write.options(**_CSV_DIALECT).csv(path)
    else:
        df.write.save(path, file_format)
    return read_result(df.sparkSession, path, df.schema, file_format)


def read_result(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read an exported result, preserving its values exactly."""
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        # By default "" is also read as null. With a unique sentinel as nullValue, only unquoted empty fields are.
        reader = reader.options(
            **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
        )
    return reader.load(path)


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path holds data that isn't a previous output, so that a mistyped path can't cause data loss."""
    if paths.exists(spark, paths.join(path, "_SUCCESS")):
        return
    for name in paths.list_names(spark, path):
        if (
            not name.startswith(("part-", "_temporary", ".spark-staging-"))
            and "=" not in name
        ):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of an earlier output"
            )


def _unique_names(names: Sequence[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for position, name in enumerate(names, 1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names[name.lower()] = name
    return list(used_names.values())


def _to_csv_column(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return F.to_json(value).alias(field.name)
    return (
        value.cast("string").alias(field.name)
        if isinstance(field.dataType, NullType)
        else value
    )
