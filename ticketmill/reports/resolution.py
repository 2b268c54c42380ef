"""Resolution time and status transition reports.

Exact metrics are computed from counts per distinct duration, so no task has to hold all of a group's values.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.tickets import INFINITY, valid_resolution_hours
from ticketmill.functions.times import hours_between, timestamp_lit
from ticketmill.operators.cleaning import title_case
from ticketmill.operators.versions import detect_state_changes
from ticketmill.operators.windows import (
    min_after,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from ticketmill.schema import VERSION_ORDER

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def _with_valid_hours(processed: DataFrame) -> DataFrame:
    return processed.withColumn("hours", valid_resolution_hours()).dropna(
        subset=["hours"]
    )


def exact_percentiles(
    processed: DataFrame, keys: Sequence[str] = ("sla_plan", "priority")
) -> DataFrame:
    """Return the count, mean and interpolated percentiles of valid resolution times per group."""
    histogram = _with_valid_hours(processed).groupBy(*keys, "hours").count()
    cumulative = with_running_aggregates(
        histogram, keys, ["hours"], below=sum_before("count"), above=sum_after("count")
    )
    hours = F.col("hours")
    count = F.col("count")
    below = F.col("below")

    def value_at(position: Column) -> Column:
        return F.max(F.when((below <= position) & (position < below + count), hours))

    def percentile(quantile: float) -> Column:
        position = (below + count + F.col("above") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative.groupBy(*keys).agg(
        F.sum(count).alias("timed"),
        (F.sum(hours * count) / F.sum(count)).alias("mean_hours"),
        *(percentile(quantile).alias(name) for name, quantile in PERCENTILES.items()),
    )


def estimate_percentiles(processed: DataFrame, key: str = "product_area") -> DataFrame:
    """Return approximate percentiles per `key` value and overall (`is_total`), using bounded-size sketches."""
    estimates = F.percentile_approx("hours", list(PERCENTILES.values()), RANK_ACCURACY)
    groups = (
        _with_valid_hours(processed)
        .rollup(key)
        .agg(
            (F.grouping(key) == 1).alias("is_total"),
            F.count("*").alias("timed"),
            estimates.alias("estimates"),
        )
    )
    return groups.select(
        "is_total",
        key,
        "timed",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def estimate_survival(
    standardized: DataFrame, now: datetime, horizons: Sequence[int]
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of tickets still open, per priority and horizon in hours.

    Tickets still open at `now` are right-censored at their current age.
    """
    age = hours_between("created_at", timestamp_lit(now))
    observed = F.coalesce(
        valid_resolution_hours(),
        F.when(F.isnull("resolution_time_hours") & (age > 0), age),
    )
    # Beyond the last horizon only the number of tickets matters, not their durations.
    clamped = F.when(observed > max(horizons), INFINITY).otherwise(observed)
    durations = (
        standardized.groupBy("priority", clamped.alias("duration"))
        .agg(
            F.count("*").alias("tickets"),
            F.count(valid_resolution_hours()).alias("ended"),
        )
        .dropna(subset=["duration"])
    )
    cumulative = with_running_aggregates(
        durations, ["priority"], ["duration"], longer=sum_after("tickets")
    )
    hazard = F.col("ended") / (F.col("tickets") + F.col("longer"))
    log_factor = F.when(hazard < 1, F.log1p(-hazard)).otherwise(-INFINITY)

    def survival_at(hours: int) -> Column:
        within_horizon = F.col("duration") <= hours
        return F.struct(
            F.lit(hours).alias("horizon_hours"),
            F.sum(F.when(within_horizon, 0).otherwise(F.col("tickets"))).alias(
                "at_risk"
            ),
            F.exp(F.sum(F.when(within_horizon, log_factor).otherwise(0.0))).alias(
                "open_share"
            ),
        )

    curves = cumulative.groupBy("priority").agg(
        F.array(*map(survival_at, horizons)).alias("curve")
    )
    return curves.select("priority", F.inline("curve"))


def summarize_status_transitions(updates: DataFrame) -> DataFrame:
    """Return the transition count, distinct tickets and hours spent in the source status for each status pair."""
    status_changes = detect_state_changes(
        title_case(updates.dropna(subset=["status"]), ["status"]), ["status"]
    )
    with_next = status_changes.with_running(
        next=min_after(F.struct(*VERSION_ORDER, "status"))
    ).rows()
    transitions = with_next.dropna(subset=["next"]).select(
        "ticket_id",
        F.col("status").alias("from_status"),
        F.col("next.status").alias("to_status"),
        hours_between("exported_at", "next.exported_at").alias("wait"),
    )
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("moves"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.avg("wait").alias("mean_wait_hours"),
        F.max("wait").alias("max_wait_hours"),
    )
