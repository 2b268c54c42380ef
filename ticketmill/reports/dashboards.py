"""Pre-aggregated metrics, so that dashboards never have to scan the tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.tickets import valid_csat_score, valid_resolution_hours
from ticketmill.functions.times import month_start
from ticketmill.operators.cleaning import drop_null_created_at
from ticketmill.operators.rollups import with_rollups
from ticketmill.reports.customers import drop_missing_customer_ids
from ticketmill.reports.service_levels import outcome_counts
from ticketmill.workspace import stage

SLICER_COLUMNS = ("region", "customer_segment", "priority", "channel")

# A sketch has 2 ** HLL_LG_CONFIG_K registers: at most 16 KB, with a standard error below 1%.
HLL_LG_CONFIG_K = 14

# Number of rollup rows that one task can deduplicate in memory.
_ROLLED_ROWS_PER_TASK = 1 << 20


def slicer_cube(
    processed: DataFrame, dimensions: Sequence[str] = SLICER_COLUMNS
) -> DataFrame:
    """Compute KPIs for every combination of `dimensions`. `rolled_up` is a bitmask of the rolled-up dimensions.

    Sums are rolled up from the finest grain. Distinct customer counts are not additive, so rows are repartitioned
    by customer and rolled up within each partition; only the aggregated cube rows are shuffled after that. Rows are
    first deduplicated to one per customer and cube cell, regardless of ticket count. Partitions are sized by the
    rollup row count, because Spark would size them by the much smaller shuffle input and the tasks would spill.
    """
    sums = processed.groupBy(*dimensions).agg(
        *outcome_counts(),
        F.sum(valid_resolution_hours()).alias("hours"),
        F.count(valid_resolution_hours()).alias("timed"),
        F.sum(valid_csat_score()).alias("points"),
        F.count(valid_csat_score()).alias("rated"),
    )
    sums = stage(sums).rows
    max_rollup_rows = (sums.agg(F.sum("tickets")).first()[0] or 0) << len(dimensions)
    num_partitions = max(
        max_rollup_rows // _ROLLED_ROWS_PER_TASK + 1,
        processed.sparkSession.sparkContext.defaultParallelism,
    )
    customer_cells = (
        drop_missing_customer_ids(processed)
        .select(*dimensions, "customer_id")
        .distinct()
        .repartition(num_partitions, "customer_id")
    )
    customer_counts = (
        with_rollups(customer_cells, dimensions)
        .distinct()
        .groupBy("rolled_up", *dimensions)
        .count()
    )
    return (
        with_rollups(sums, dimensions)
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("tickets").alias("tickets"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("customers"),
            F.sum("resolved").alias("resolved"),
            F.sum("breached").alias("breached"),
            F.try_divide(F.sum("hours"), F.sum("timed")).alias("mean_hours"),
            F.try_divide(F.sum("points"), F.sum("rated")).alias("mean_csat"),
        )
    )


def customer_sketches(processed: DataFrame) -> DataFrame:
    """Return the ticket count and a HyperLogLog `sketch` of customer ids per month and region."""
    grouped = drop_null_created_at(drop_missing_customer_ids(processed)).groupBy(
        month_start("created_at").alias("month_start"), "region"
    )
    # Hash the id first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LG_CONFIG_K)
    return grouped.agg(F.count("*").alias("tickets"), sketch.alias("sketch"))


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over the cube of month and region. Null marks a rolled-up dimension."""
    return sketches.cube("month_start", "region").agg(
        F.sum("tickets").alias("tickets"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
