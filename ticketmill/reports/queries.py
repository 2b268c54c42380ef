"""Reports over the input tables in `data_dir`. Reports that persist a table write it to a scratch lake."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticketmill.lake import Lake
from ticketmill.plans.publish import publish
from ticketmill.reports import (
    customers,
    dashboards,
    resolution,
    sampling,
    satisfaction,
    service_levels,
    volume,
)
from ticketmill.sources.sinks import export_result
from ticketmill.sources.tables import read_processed, read_standardized, read_table

# Date range and snapshot timestamp of the export.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 6, 30)
EXPORTED_AT = datetime(2025, 7, 1, tzinfo=UTC)

# Thresholds, in hours, that define the SLA plans and resolution speed buckets.
HOUR_THRESHOLDS = (4, 8, 24, 48, 72)


def sla_breach_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SLA breach rate by plan."""
    return service_levels.breaches_by_plan(read_processed(spark, data_dir))


def rolling_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's breach rate over a rolling 28-day window."""
    return service_levels.rolling_breaches(read_processed(spark, data_dir))


def sla_limit_what_if(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = HOUR_THRESHOLDS
) -> DataFrame:
    """Report how each plan's breaches would change under alternative SLA limits."""
    return service_levels.breaches_under_limits(read_processed(spark, data_dir), limits)


def office_hours_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's breaches that remain when only business hours count toward the SLA."""
    return service_levels.breaches_in_office_hours(read_processed(spark, data_dir))


def desk_hours_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's breaches that remain when only the regional desk's business hours count toward the SLA."""
    calendars = (
        read_table(spark, data_dir, name)
        for name in ("office_hours", "office_holidays")
    )
    return service_levels.breaches_in_desk_hours(
        read_processed(spark, data_dir), *calendars
    )


def overdue_open_tickets(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the queue of open tickets that are past their SLA limit."""
    return service_levels.overdue_queue(read_standardized(spark, data_dir), now)


def breach_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent attribute combinations whose breach rate is at least 1.5 times the average."""
    return service_levels.risky_patterns(read_processed(spark, data_dir))


def region_daily_volume(
    spark: SparkSession,
    data_dir: str,
    region: str = "Eu",
    start_date: date = date(2024, 10, 1),
    end_date: date = date(2025, 3, 31),
) -> DataFrame:
    """Compute one region's daily ticket volume from the published table partitioned by region."""
    by_region = publish(
        Lake.scratch(spark),
        "tickets",
        read_processed(spark, data_dir),
        partition_by="region",
    )
    return volume.daily_volume(by_region, region, start_date, end_date)


def monthly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ticket volume and growth per product area."""
    return volume.monthly_trend(read_processed(spark, data_dir))


def arrival_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticket arrivals by channel, weekday and hour."""
    return volume.weekly_heatmap(read_processed(spark, data_dir))


def top_issues_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent issues in each region."""
    return volume.top_issues(read_processed(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tickets at the end of each day, by priority."""
    return volume.backlog(read_processed(spark, data_dir), FIRST_DAY, LAST_DAY)


def backlog_aging(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Report the age of open tickets by priority."""
    return volume.open_by_age(read_standardized(spark, data_dir), now)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes that suggest outages, starting on the first day with four weeks of history."""
    return volume.detect_spikes(
        read_processed(spark, data_dir), FIRST_DAY + timedelta(weeks=4), LAST_DAY
    )


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution time percentiles by plan and priority."""
    return resolution.exact_percentiles(read_processed(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate resolution time percentiles by product area and overall."""
    return resolution.estimate_percentiles(read_processed(spark, data_dir))


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of tickets still open after 4 to 72 hours, by priority."""
    return resolution.estimate_survival(
        read_standardized(spark, data_dir), EXPORTED_AT, HOUR_THRESHOLDS
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions and the wait time before each."""
    return resolution.summarize_status_transitions(
        read_table(spark, data_dir, "ticket_updates")
    )


def sentiment_by_product_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per product area under both the as-coded and documented rules."""
    return satisfaction.mean_sentiment(read_processed(spark, data_dir))


def csat_by_resolution_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down CSAT buckets by resolution speed."""
    return satisfaction.buckets_by_speed(read_processed(spark, data_dir))


def csat_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's net score and the correlation of its ratings with resolution hours and reopens."""
    return satisfaction.rating_correlations(read_processed(spark, data_dir))


def csat_response_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that correct CSAT metrics for nonresponse bias."""
    return satisfaction.response_weights(read_processed(spark, data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scorecard table, with one row per customer."""
    return (
        Lake.scratch(spark)
        .table("customer_scorecard")
        .replace(customers.scorecard(read_processed(spark, data_dir)))
    )


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts made within seven days of the customer's previous contact about the same product area."""
    return customers.mark_repeat_contacts(read_processed(spark, data_dir))


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of resolved tickets with no reopen or repeat contact."""
    return customers.lasting_resolutions(read_processed(spark, data_dir), EXPORTED_AT)


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer plan changes and how many directly follow an SLA breach."""
    return customers.plan_moves(read_processed(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers keep filing tickets in the months after their first."""
    return customers.cohorts(read_processed(spark, data_dir))


def customer_peak_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's peak number of concurrently open tickets."""
    return customers.peak_open_tickets(read_processed(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who file at least 0.5% of all tickets."""
    return customers.find_heavy_hitters(read_table(spark, data_dir, "tickets"))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return dashboard KPIs for every combination of region, segment, priority and channel."""
    return (
        Lake.scratch(spark)
        .table("kpi_cube")
        .replace(dashboards.slicer_cube(read_processed(spark, data_dir)))
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by month and region from stored HyperLogLog sketches."""
    sketches = dashboards.customer_sketches(read_processed(spark, data_dir))
    return dashboards.combine_sketches(
        Lake.scratch(spark).table("customer_sketches").replace(sketches)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 resolved tickets per channel and priority for quality control and export them to the results zone."""
    sample = sampling.sample_resolved(read_processed(spark, data_dir))
    return export_result(
        sample, Lake.scratch(spark).path("results", "review_sample"), "parquet"
    )
