"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField

from ticketmill.functions.text import digest
from ticketmill.sources.catalog import quoted

# Strings of at least this many bytes are compared by their digest, which is also this long.
_DIGEST_LENGTH = 64


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, data type and non-null count."""
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(quoted(field.name)).alias("filled_values"),
        )
        for position, field in enumerate(df.schema, 1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, blank and exact distinct counts and maximum string length in one scan."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted = df.select(*map(_as_text, df.schema)).unpivot(
        [], None, "column_name", "value"
    )
    value, row_count = F.col("value"), F.col("count")
    value_counts = unpivoted.groupBy(
        "column_name",
        F.when(F.octet_length(value) < _DIGEST_LENGTH, value)
        .otherwise(digest(value))
        .alias("key"),
        F.length(value).alias("length"),
        (F.ltrim(value) == "").alias("blank"),
    ).count()
    # Add a placeholder row per column so that every column is reported even when the table is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    profile = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("key"), row_count)).alias("null_values"),
            F.sum(F.when(F.col("blank"), row_count)).alias("blank_values"),
            F.count("key").alias("distinct_values"),
            F.max(
                F.when(F.col("column_name").isin(string_columns), F.col("length"))
            ).alias("max_length"),
        )
    )
    return profile.fillna(0, ["row_count", "null_values", "blank_values"])


def _as_text(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would cast to distinct strings.
    return (
        (value + 0 if isinstance(field.dataType, FractionalType) else value)
        .cast("string")
        .alias(field.name)
    )
