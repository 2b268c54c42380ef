"""SLA compliance reports."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.numbers import exact
from ticketmill.functions.tickets import sla_limit_hours
from ticketmill.functions.times import (
    SECONDS_PER_HOUR,
    hours_between,
    timestamp_lit,
    cumulative_business_seconds,
    open_seconds,
)
from ticketmill.operators.calendar import day_window
from ticketmill.operators.cleaning import drop_null_created_at
from ticketmill.operators.desk_clock import with_desk_seconds
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.rollups import with_rollups
from ticketmill.operators.windows import with_running_aggregates, sum_before
from ticketmill.workspace import stage

PATTERN_COLUMNS = (
    "priority",
    "channel",
    "sla_plan",
    "region",
    "product_area",
    "issue_type",
)


def outcome_counts() -> list[Column]:
    """Return the `tickets`, `resolved` and `breached` aggregate expressions for processed tickets."""
    return [
        F.count("*").alias("tickets"),
        F.sum("is_resolved").alias("resolved"),
        F.sum("sla_breached").alias("breached"),
    ]


def breaches_by_plan(processed: DataFrame) -> DataFrame:
    """Return the ticket, resolution and breach counts and the breach rate per SLA plan."""
    counts = processed.groupBy("sla_plan").agg(*outcome_counts())
    return counts.withColumn("breach_rate", F.col("breached") / F.col("tickets"))


def rolling_breaches(processed: DataFrame, days: int = 28) -> DataFrame:
    """Return daily counts and trailing totals over `days` calendar days, for each plan and day with tickets."""
    by_day = drop_null_created_at(processed).groupBy(
        "sla_plan", F.to_date("created_at").alias("created_day")
    )
    window = day_window(["sla_plan"], "created_day", 1 - days, 0)
    tickets = F.sum("tickets").over(window)
    breached = F.sum("breached").over(window)
    rolling = {
        f"tickets_{days}d": tickets,
        f"breached_{days}d": breached,
        f"breach_rate_{days}d": breached / tickets,
    }
    return by_day.agg(*outcome_counts()).drop("resolved").withColumns(rolling)


def breaches_under_limits(processed: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return breaches under each candidate limit and the change from the current count, per plan with an SLA."""
    hours = F.col("resolution_time_hours")
    candidates = (
        F.struct(
            F.lit(limit).alias("limit_hours"),
            F.count_if(hours > limit).alias("breached"),
        )
        for limit in limits
    )
    plans = processed.groupBy("sla_plan").agg(
        F.count("*").alias("tickets"),
        F.sum("sla_breached").alias("today"),
        F.array(*candidates).alias("candidates"),
    )
    return (
        plans.where(sla_limit_hours().isNotNull())
        .select("*", F.inline("candidates"))
        .select(
            "sla_plan",
            "limit_hours",
            "tickets",
            "breached",
            (F.col("breached") / F.col("tickets")).alias("breach_rate"),
            (F.col("breached") - F.col("today")).alias("breach_change"),
        )
    )


def breaches_in_office_hours(
    processed: DataFrame, opens: int = 9, closes: int = 17
) -> DataFrame:
    """Compare each plan's breaches and mean duration of `finished` tickets in elapsed versus business hours.

    Business hours run from `opens` to `closes` (UTC), Monday to Friday. `breached` counts all breaches, and
    `untimed` counts those whose business hours cannot be computed because they lack a valid start or duration.
    """
    seconds = cumulative_business_seconds(
        F.col("end"), opens, closes
    ) - cumulative_business_seconds(F.col("start"), opens, closes)
    return _compare_elapsed_and_business_hours(
        _open_spans(processed).withColumn("office_seconds", seconds)
    )


def breaches_in_desk_hours(
    processed: DataFrame, shifts: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Like `breaches_in_office_hours`, but with each region's shifts, time zone and holidays; see `with_desk_seconds`.

    Breaches in a region without a support desk also count as `untimed`.
    """
    durations = with_desk_seconds(_open_spans(processed), shifts, holidays)
    return _compare_elapsed_and_business_hours(
        durations.withColumnRenamed("desk_seconds", "office_seconds")
    )


def _open_spans(processed: DataFrame) -> DataFrame:
    start = F.unix_seconds("created_at")
    hours = F.col("resolution_time_hours")
    end = start + open_seconds(hours)
    return processed.select(
        "sla_plan",
        "region",
        hours,
        "sla_breached",
        start.alias("start"),
        end.alias("end"),
    )


def _compare_elapsed_and_business_hours(durations: DataFrame) -> DataFrame:
    business_hours = F.col("office_seconds") / SECONDS_PER_HOUR
    return durations.groupBy("sla_plan").agg(
        F.count(business_hours).alias("finished"),
        F.avg(F.when(business_hours.isNotNull(), F.col("resolution_time_hours"))).alias(
            "mean_hours"
        ),
        F.avg(business_hours).alias("mean_office_hours"),
        F.sum("sla_breached").alias("breached"),
        F.count_if(business_hours > sla_limit_hours()).alias("office_breached"),
        F.count_if(business_hours.isNull() & (F.col("sla_breached") == 1)).alias(
            "untimed"
        ),
    )


def overdue_queue(standardized: DataFrame, now: datetime) -> DataFrame:
    """Return open tickets that exceed their SLA limit at `now`, ranked oldest first within each plan.

    The `sla_breached` flag misses these because it treats an open ticket's duration as zero hours.
    """
    hours_over = hours_between("created_at", timestamp_lit(now)) - sla_limit_hours()
    overdue = stage(
        standardized.where(F.isnull("resolution_time_hours") & (hours_over > 0)).select(
            "ticket_id",
            "customer_id",
            "sla_plan",
            "created_at",
            hours_over.alias("hours_over"),
        )
    ).rows
    per_second = overdue.groupBy("sla_plan", "created_at").count()
    ranks = with_running_aggregates(
        per_second, ["sla_plan"], ["created_at"], ahead=sum_before("count")
    ).drop("count")
    ranked = join_lookup(overdue, ranks, ["sla_plan", "created_at"])
    return ranked.select(*overdue.columns, (F.col("ahead") + 1).alias("queue_rank"))


def risky_patterns(
    processed: DataFrame,
    columns: Sequence[str] = PATTERN_COLUMNS,
    most_columns: int = 3,
    min_support: Fraction = Fraction(1, 100),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find combinations of up to `most_columns` values that meet the minimum support and breach-rate lift.

    A null in the result is a wildcard. Tickets are pre-aggregated by all `columns`, so the grouping sets
    expand aggregated rows rather than individual tickets. Both thresholds are checked with integer arithmetic.
    """
    sums = {name: F.sum(name) for name in ("tickets", "breached")}
    counts = stage(processed.groupBy(*columns).agg(*outcome_counts()).drop("resolved"))
    all_tickets, all_breached = (
        F.lit(total or 0) for total in counts.rows.agg(*sums.values()).first()
    )

    rollups = with_rollups(counts.rows, columns, range(1, most_columns + 1))
    no_source_nulls = sum(
        F.isnull(name).cast("int") for name in columns
    ) == F.bit_count("rolled_up")
    patterns = (
        rollups.where(no_source_nulls)
        .groupBy(*columns)
        .agg(*(total.alias(name) for name, total in sums.items()))
    )
    tickets = F.col("tickets")
    breached = F.col("breached")
    meets_support = (
        exact(tickets) * min_support.denominator
        >= exact(all_tickets) * min_support.numerator
    )
    meets_lift = (
        exact(breached) * all_tickets * min_lift.denominator
        >= exact(all_breached) * tickets * min_lift.numerator
    )
    return patterns.where((breached > 0) & meets_support & meets_lift).select(
        *columns,
        tickets,
        breached,
        (breached / tickets * F.try_divide(all_tickets, all_breached)).alias("lift"),
    )
