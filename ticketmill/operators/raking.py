"""Raking (iterative proportional fitting) of the cells of a contingency table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.workspace import stage, stage_result


def rake(
    cells: DataFrame,
    margins: Sequence[str],
    sample_col: str,
    target_col: str,
    num_iterations: int,
) -> DataFrame:
    """Add a `weight` such that the weighted marginal totals of `sample_col` approximate those of `target_col`.

    Each iteration rescales the weights to fit each margin in turn, so the last margin fits exactly. Null is
    treated as its own category, and `sample_col` must be positive in every cell.

    A weight is the product of one factor per margin, so the cells are staged once and each step only
    computes one margin's small factor table from the factors of the other margins.
    """

    def fit_weights() -> DataFrame:
        staged, factors = stage(cells).rows, {}
        factor = (F.sum(target_col) / F.sum(F.col("weight") * F.col(sample_col))).alias(
            "_factor"
        )
        for margin in list(margins) * num_iterations:
            factors.pop(margin, None)
            factors[margin] = stage(
                _apply_weight_factors(staged, factors)
                .groupBy(F.col(margin).alias("_value"))
                .agg(factor)
            ).rows
        return _apply_weight_factors(staged, factors)

    return stage_result(cells.sparkSession, fit_weights).rows


def _apply_weight_factors(
    cells: DataFrame, factors: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `weight`, the product of each cell's margin factors.

    Both sides of each join are staged, so Spark knows their sizes and can split skewed partitions.
    """
    weighted = cells.withColumn("weight", F.lit(1.0))
    for margin, factor_table in factors.items():
        joined = weighted.join(factor_table, F.col(margin).eqNullSafe(F.col("_value")))
        weighted = joined.select(
            *cells.columns, (F.col("weight") * F.col("_factor")).alias("weight")
        )
    return weighted
