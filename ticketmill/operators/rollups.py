"""Aggregation over many grouping sets at once.

Spark's built-in `cube` discards the input partitioning, so the expanded rows are always shuffled, and its
generated code grows with the number of grouping sets. Exploding an array of bitmasks avoids both problems.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_rollups(
    df: DataFrame, columns: Sequence[str], sizes: Sequence[int] | None = None
) -> DataFrame:
    """Replicate each row for every grouping set of `columns`, or only for sets of the given `sizes`.

    Columns outside the grouping set become null, and `rolled_up` has a bit set for each of them. As in
    `grouping_id`, the first column maps to the most significant bit.
    """
    num_cols = len(columns)
    masks = [
        mask
        for mask in range(2**num_cols)
        if sizes is None or num_cols - mask.bit_count() in sizes
    ]
    masked_cols = {
        name: F.when(F.col("rolled_up").bitwiseAND(1 << bit_index) == 0, F.col(name))
        for bit_index, name in enumerate(reversed(columns))
    }
    return df.withColumn("rolled_up", F.explode(F.lit(masks))).withColumns(masked_cols)
