"""Spelling consistency and distribution drift checks for categorical columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.times import month_start
from ticketmill.operators.cleaning import drop_null_created_at
from ticketmill.schema import CATEGORY_COLUMNS
from ticketmill.workspace import stage


def audit_spellings(tickets: DataFrame) -> DataFrame:
    """Return each raw category value with its title-cased form and the number of variants left after cleaning.

    Values are variants of one category if they differ only in case, surrounding spaces, or `_` in place of a
    space. `clean_variants` above 1 means that dashboards will show one category as several.
    """
    unpivoted = tickets.unpivot(
        [], list(CATEGORY_COLUMNS), "column_name", "raw_value"
    ).dropna()
    spellings = stage(
        unpivoted.groupBy("column_name", "raw_value")
        .agg(
            F.initcap("raw_value").alias("clean_value"), F.count("*").alias("row_count")
        )
        .withColumn("kin", F.translate(F.lower(F.trim("raw_value")), "_", " "))
    ).rows
    variants = spellings.groupBy("column_name", "kin").agg(
        F.count_distinct("clean_value").alias("clean_variants")
    )
    return spellings.join(variants, ["column_name", "kin"]).drop("kin")


def monthly_drift(processed: DataFrame) -> DataFrame:
    """Compute the month-over-month total variation `distance` and count of `new_values` per category column."""
    with_month = drop_null_created_at(processed).withColumn(
        "month_start", month_start("created_at")
    )
    unpivoted = with_month.unpivot(
        "month_start", list(CATEGORY_COLUMNS), "column_name", "value"
    )
    counts = unpivoted.groupBy("column_name", "month_start", "value").count()

    # Emit each count twice: once for its own month and once as the baseline for the next month.
    count = F.col("count")
    next_month = F.add_months("month_start", 1)
    month_entries = F.array(
        F.struct("month_start", count.alias("now"), F.lit(0).alias("before")),
        F.struct(
            next_month.alias("month_start"),
            F.lit(0).alias("now"),
            count.alias("before"),
        ),
    )
    paired_counts = stage(
        counts.select("column_name", "value", F.inline(month_entries))
        .groupBy("column_name", "month_start", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    ).rows
    keys = ["column_name", "month_start"]
    totals = paired_counts.groupBy(*keys).agg(
        F.sum("now").alias("all_now"), F.sum("before").alias("all_before")
    )
    with_totals = paired_counts.join(
        totals.where((F.col("all_now") > 0) & (F.col("all_before") > 0)), keys
    )
    share_diff = F.abs(
        F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before")
    )
    return with_totals.groupBy(*keys).agg(
        F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("distance"),
        F.count_if(F.col("before") == 0).alias("new_values"),
    )
