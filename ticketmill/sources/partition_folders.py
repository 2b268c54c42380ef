"""Encode and decode partition values that are too long for a directory name.

File systems limit names to 255 bytes, and escaping can triple a value's length. Long values are therefore replaced
with a short placeholder, and the original is stored in an extra column, which is null for all other rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PLACEHOLDER_PREFIX = "~long-"

_MAX_PARTITION_VALUE_BYTES = 64


def long_value_column(col_name: str) -> str:
    """Return the name of the column that stores a partition column's long values."""
    return f"_{col_name}_text"


def placeholder_sql(col_name: str) -> str:
    """Return a SQL expression that computes the placeholder for a column's value."""
    return f"concat('{PLACEHOLDER_PREFIX}', sha2(`{col_name}`, 256))"


def stored_schema(schema: StructType, partition_cols: Sequence[str]) -> StructType:
    return StructType(
        [
            *schema,
            *(
                StructField(long_value_column(name), StringType())
                for name in _string_partition_columns(schema, partition_cols)
            ),
        ]
    )


def encode_partition_values(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Replace long partition values with placeholders for storage.

    Values that already look like a placeholder are encoded too, to avoid ambiguity.
    """
    for name in _string_partition_columns(df.schema, partition_cols):
        value = F.col(name)
        needs_placeholder = (
            F.octet_length(value) > _MAX_PARTITION_VALUE_BYTES
        ) | value.startswith(PLACEHOLDER_PREFIX)
        encoded_value = F.when(
            needs_placeholder, F.expr(placeholder_sql(name))
        ).otherwise(value)
        df = df.withColumns(
            {
                name: encoded_value,
                long_value_column(name): F.when(needs_placeholder, value),
            }
        )
    return df


def decode_partition_values(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Reverse `encode_partition_values` while preserving partition pruning.

    Pruning relies on the union and on the predicate that lets Spark derive a long value's partition directory.
    """
    for name in _string_partition_columns(df.schema, partition_cols):
        is_placeholder = F.coalesce(
            F.col(name).startswith(PLACEHOLDER_PREFIX), F.lit(False)
        )
        pruning_predicate = F.col(name) == F.expr(
            placeholder_sql(long_value_column(name))
        )
        decoded = df.where(is_placeholder & pruning_predicate).withColumn(
            name, F.col(long_value_column(name))
        )
        df = (
            df.where(~is_placeholder).unionByName(decoded).drop(long_value_column(name))
        )
    return df


def _string_partition_columns(
    schema: StructType, partition_cols: Sequence[str]
) -> list[str]:
    return [
        field.name
        for field in schema
        if field.name in partition_cols and field.dataType == StringType()
    ]
