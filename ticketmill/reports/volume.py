"""Ticket volume reports by time period and category.

Tickets are aggregated by day or month before any window function runs, so each window has one row per period.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.numbers import exact
from ticketmill.functions.tickets import has_valid_hours, was_reopened
from ticketmill.functions.times import (
    SECONDS_PER_DAY,
    hours_between,
    timestamp_lit,
    month_start,
    open_seconds,
)
from ticketmill.operators.calendar import day_window, fill_missing_days
from ticketmill.operators.cleaning import drop_null_created_at
from ticketmill.operators.versions import top_per_group
from ticketmill.workspace import stage


def daily_volume(
    processed: DataFrame, region: str, start_date: date, end_date: date
) -> DataFrame:
    """Return a region's daily ticket and resolution counts from `start_date` to `end_date`, inclusive.

    On a table partitioned by region, this scans a single partition and pushes down the time range filter.
    """
    created_at = F.col("created_at")
    start = F.lit(start_date).cast("timestamp")
    end = F.date_add(F.lit(end_date), 1).cast("timestamp")
    filtered = processed.where(
        (F.col("region") == region) & (created_at >= start) & (created_at < end)
    )
    daily = filtered.groupBy(F.to_date(created_at).alias("created_day")).agg(
        F.count("*").alias("tickets"), F.sum("is_resolved").alias("resolved")
    )
    return fill_missing_days(daily, [], "created_day", start_date, end_date)


def monthly_trend(processed: DataFrame) -> DataFrame:
    """Return monthly ticket counts per product area with prior-month, prior-year and year-to-date figures."""
    by_month = drop_null_created_at(processed).groupBy(
        "product_area", month_start("created_at").alias("month_start")
    )
    month_window = Window.partitionBy("product_area").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    previous_month, previous_year = (
        F.coalesce(
            F.sum("tickets").over(month_window.rangeBetween(-lag, -lag)), F.lit(0)
        )
        for lag in (1, 12)
    )
    ytd_window = Window.partitionBy("product_area", F.year("month_start")).orderBy(
        "month_start"
    )
    return by_month.agg(F.count("*").alias("tickets")).withColumns(
        {
            "previous_month": previous_month,
            "previous_year": previous_year,
            "growth": F.try_divide(F.col("tickets") - previous_month, previous_month),
            "year_to_date": F.sum("tickets").over(ytd_window),
        }
    )


def weekly_heatmap(processed: DataFrame) -> DataFrame:
    """Return the ticket count, channel share and single-date peak per channel, weekday (1 is Monday) and hour."""
    hourly = (
        drop_null_created_at(processed)
        .groupBy("channel", F.date_trunc("hour", "created_at").alias("hour"))
        .count()
    )
    cells = hourly.groupBy(
        "channel",
        (F.weekday("hour") + 1).alias("weekday_no"),
        F.hour("hour").alias("hour_of_day"),
    ).agg(F.sum("count").alias("tickets"), F.max("count").alias("peak_tickets"))
    share = F.col("tickets") / F.sum("tickets").over(Window.partitionBy("channel"))
    return cells.select(
        "channel",
        "weekday_no",
        "hour_of_day",
        "tickets",
        share.alias("share_of_channel"),
        "peak_tickets",
    )


def top_issues(processed: DataFrame, count: int = 5) -> DataFrame:
    """Return each region's most frequent (product area, issue type) pairs and their reopen rates."""
    issue_columns = ["product_area", "issue_type"]
    issue_counts = stage(
        processed.dropna(subset=issue_columns)
        .groupBy("region", *issue_columns)
        .agg(
            F.count("*").alias("tickets"), F.count_if(was_reopened()).alias("reopened")
        )
    ).rows
    region_totals = issue_counts.groupBy("region").agg(
        F.sum("tickets").alias("region_tickets")
    )
    return (
        top_per_group(
            issue_counts, ["region"], [F.desc("tickets"), *issue_columns], count
        )
        .join(region_totals, "region")
        .select(
            "region",
            "rank_no",
            *issue_columns,
            "tickets",
            (F.col("tickets") / F.col("region_tickets")).alias("share_of_region"),
            (F.col("reopened") / F.col("tickets")).alias("reopen_rate"),
        )
    )


def backlog(processed: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return daily opened, closed and end-of-day backlog counts per priority from `start_date` to `end_date`.

    A ticket's close time is its creation time plus its resolution hours, regardless of status.
    """
    close_seconds = F.unix_seconds("created_at") + open_seconds(
        F.col("resolution_time_hours")
    )
    days = F.array(
        F.to_date("created_at"),
        F.date_from_unix_date(F.floor(close_seconds / SECONDS_PER_DAY)),
    )
    events = (
        drop_null_created_at(processed)
        .where(has_valid_hours())
        .select("priority", F.posexplode(days).alias("closing", "day"))
    )

    # Earlier events are clamped to `start_date`. They affect the backlog but not the opened and closed counts.
    is_close_event = F.col("closing") == 1
    in_range = F.col("day") >= start_date
    daily = (
        events.dropna(subset=["day"])
        .groupBy("priority", F.greatest("day", F.lit(start_date)).alias("calendar_day"))
        .agg(
            F.count_if(in_range & ~is_close_event).alias("opened"),
            F.count_if(in_range & is_close_event).alias("closed"),
            F.sum(F.when(is_close_event, -1).otherwise(1)).alias("change"),
        )
    )
    running_total = F.sum("change").over(
        Window.partitionBy("priority").orderBy("calendar_day")
    )
    return (
        fill_missing_days(daily, ["priority"], "calendar_day", start_date, end_date)
        .withColumn("backlog", running_total)
        .drop("change")
    )


def open_by_age(
    standardized: DataFrame, now: datetime, buckets: Sequence[int] = (0, 1, 7, 30, 90)
) -> DataFrame:
    """Summarize tickets open at `now` by priority and age bucket, labeled by the bucket's lower bound in days."""
    age_days = hours_between("created_at", timestamp_lit(now)) / 24
    bucket = F.coalesce(
        *(F.when(age_days >= days, days) for days in sorted(buckets, reverse=True))
    ).alias("from_days")
    open_tickets = standardized.where(
        F.isnull("resolution_time_hours") & (age_days >= min(buckets))
    )
    return open_tickets.groupBy("priority", bucket).agg(
        F.count("*").alias("tickets"),
        F.avg(age_days).alias("mean_age_days"),
        F.min("created_at").alias("oldest_at"),
    )


def detect_spikes(
    processed: DataFrame,
    start_date: date,
    end_date: date,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_tickets: int = 5,
) -> DataFrame:
    """Find days when a product area's volume is more than `z_threshold` standard deviations above its baseline mean.

    The baseline is the preceding `baseline_days` calendar days, including days without tickets. The comparison
    uses integer arithmetic, so floating-point error cannot misclassify a day exactly on the threshold.
    """
    valid = drop_null_created_at(processed).dropna(subset=["product_area"])
    by_day = valid.groupBy("product_area", F.to_date("created_at").alias("created_day"))
    daily = by_day.agg(F.count("*").alias("tickets"))
    tickets = exact(F.col("tickets"))
    baseline_window = day_window(["product_area"], "created_day", -baseline_days, -1)
    with_baseline = daily.withColumns(
        {
            "total": F.coalesce(F.sum(tickets).over(baseline_window), F.lit(0)),
            "squares": F.coalesce(
                F.sum(tickets * tickets).over(baseline_window), F.lit(0)
            ),
        }
    )
    total = F.col("total")
    excess = tickets * baseline_days - total
    scaled_variance = F.col("squares") * baseline_days - total * total
    is_spike = (
        (tickets >= min_tickets)
        & (excess > 0)
        & (excess * excess > scaled_variance * z_threshold**2)
    )
    return with_baseline.where(
        is_spike & F.col("created_day").between(start_date, end_date)
    ).select(
        *daily.columns,
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )
