"""Schema inference for CSV files (see `csv_records` for the input format).

Each value is mapped to a bitmask of compatible types. The masks are intersected before the
shuffle, so only one small row per file and column is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions import csv_text
from ticketmill.functions.value_types import (
    compatible_types_mask,
    mask_has_type,
    narrowest_type,
)
from ticketmill.sources.csv_records import split_records


def _compute_column_type_stats(files: DataFrame, file_id_col: str) -> DataFrame:
    """Return the name, compatible-types mask and value counts for each column of each file."""
    cells = split_records(
        files.select(file_id_col, "content"), keep_header=True
    ).select(
        file_id_col, "record_no", F.posexplode_outer("fields").alias("place", "field")
    )
    is_header = F.col("record_no") == 0
    field = F.col("field")
    typed_cells = cells.select(
        file_id_col,
        (F.col("place") + 1).alias("column_no"),
        F.when(is_header, F.lower(csv_text.unescape(field))).alias("column_name"),
        F.when(~is_header, csv_text.parse_field(field)).alias("text"),
    ).withColumn("types", compatible_types_mask(F.col("text")))
    # Grouping by the name, rather than aggregating it, keeps this step a hash aggregation.
    partial_stats = typed_cells.groupBy(file_id_col, "column_no", "column_name").agg(
        F.bit_and("types").alias("types"),
        F.count("types").alias("filled_values"),
        F.count_if(mask_has_type(F.col("types"), "double")).alias("numeric_values"),
    )
    column_stats = partial_stats.groupBy(file_id_col, "column_no").agg(
        F.max("column_name").alias("column_name"),
        F.bit_and("types").alias("types"),
        F.sum("filled_values").alias("filled_values"),
        F.sum("numeric_values").alias("numeric_values"),
    )
    return column_stats.where(F.col("column_name").isNotNull())


def infer_schema_per_file(files: DataFrame, file_id_col: str) -> DataFrame:
    """Return one row per file and column, with the narrowest `data_type` that fits its values."""
    return _compute_column_type_stats(files, file_id_col).select(
        file_id_col,
        "column_no",
        "column_name",
        narrowest_type(F.col("types")).alias("data_type"),
    )


def infer_merged_schema(files: DataFrame, file_id_col: str) -> DataFrame:
    """Return one row per distinct column name, with the narrowest type that fits its values across all files.

    `column_no` is the column's mean position in the headers and is used to order a table's columns.
    """
    deduplicated_stats = (
        _compute_column_type_stats(files, file_id_col)
        .groupBy(file_id_col, "column_name")
        .agg(
            F.min(
                F.struct("column_no", "types", "filled_values", "numeric_values")
            ).alias("first")
        )
    )
    return deduplicated_stats.groupBy("column_name").agg(
        narrowest_type(F.bit_and("first.types")).alias("data_type"),
        F.count("*").alias("file_count"),
        F.sum("first.filled_values").alias("filled_values"),
        F.sum("first.numeric_values").alias("numeric_values"),
        F.avg("first.column_no").alias("column_no"),
    )
