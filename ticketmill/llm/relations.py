"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.workspace import stage

DOCUMENT_KEY = "struct<id: long, version: long>"


def document_key() -> Column:
    """Build the key that identifies and orders documents: the id, plus a 64-bit text hash as a tiebreaker."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def lot() -> Column:
    """Hash `doc_id` to a deterministic value in [0, 1) for sampling training data."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("lot")), 11) / float(1 << 53)


def unpack_row(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the `row` struct. Entries in `new_columns` replace fields of the same name, or are appended.

    Operators wrap their input in this struct to avoid name collisions with their internal columns.
    """
    field_names = df.schema["row"].dataType.names
    fields = [
        new_columns.get(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    existing_names = {name.lower() for name in field_names}
    return df.select(
        *fields,
        *(
            value.alias(name)
            for name, value in new_columns.items()
            if name not in existing_names
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def filter_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once.

    Counts are aggregated map-side before the shuffle, and staged so that Spark can split skewed join keys.
    """
    duplicate_keys = stage(df.groupBy(key).count().where("count > 1").select(key))
    return df.join(duplicate_keys.rows, key, "left_semi")


def with_prefix_sums(
    df: DataFrame, order_col: str, bucket_bits: int, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<name>_before`, the exclusive prefix sum ordered by the long column `order_col`, and `<name>_total`.

    Rows that differ only in the lowest `bucket_bits` bits of `order_col` form a bucket summed by one task. The global
    window sees one row per bucket, so choose `bucket_bits` to limit both the size and the number of buckets.
    """
    bucketed = df.withColumn("band", F.shiftright(order_col, bucket_bits))
    preceding_frame = Window.unboundedPreceding, -1
    preceding_buckets = Window.orderBy("band").rowsBetween(*preceding_frame)
    all_buckets = preceding_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = (
        Window.partitionBy("band").orderBy(order_col).rowsBetween(*preceding_frame)
    )
    bucket_totals = bucketed.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    bucket_offsets = bucket_totals.select(
        "band",
        *(
            F.zeroifnull(F.sum(name).over(preceding_buckets)).alias(f"{name}_before")
            for name in value_cols
        ),
        *(F.sum(name).over(all_buckets).alias(f"{name}_total") for name in value_cols),
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(preceding_rows))
        for name in value_cols
    }
    return bucketed.join(bucket_offsets, "band").withColumns(prefix_sums).drop("band")


def collect_in_blocks(
    df: DataFrame, weight: Column, max_weight: int
) -> Iterator[pa.Table]:
    """Collect a query set to the driver in blocks. Excluding its last row, each block's weight is below `max_weight`."""
    weighted = stage(
        df.withColumns({"order": F.xxhash64(*df.columns), "weight": weight})
    ).rows
    block = F.floor(F.col("weight_before") / max_weight).alias("block")
    with_block_ids = stage(
        with_prefix_sums(weighted, "order", 54, ["weight"]).select(*df.columns, block)
    ).rows
    for (block_id,) in sorted(with_block_ids.select("block").distinct().collect()):
        yield with_block_ids.where(F.col("block") == block_id).drop("block").toArrow()
