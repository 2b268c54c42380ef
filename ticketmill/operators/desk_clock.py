"""Durations measured in the business hours of each region's support desk.

Open intervals are precomputed per region and UTC day, along with the cumulative business seconds before that day. A
duration is the difference between two cumulative values, so each ticket needs two lookups however long it was open.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.times import SECONDS_PER_DAY
from ticketmill.operators.joins import join_lookup
from ticketmill.workspace import stage

# The calendar is generated in buckets of this many days, and only for buckets that overlap a span.
_DAYS_PER_BUCKET = 32


def with_desk_seconds(
    spans: DataFrame, shifts: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add `desk_seconds`, the business time between Unix seconds `start` and `end`; null if the `region` has no desk.

    Args:
        shifts: Rows of `region` (case-insensitive), `time_zone`, `weekday_no` (1 = Monday), and the local
            `opens_minute` and `closes_minute`. Overlaps count once. Rows that are incomplete, close before they open
            or have an unknown time zone are ignored.
        holidays: Rows of `region` and the local `holiday_date` on which its desk is closed.
    """
    calendar = stage(
        _build_open_intervals(
            _days_spanned(spans), _filter_valid_shifts(shifts), holidays
        )
    )
    result = spans
    for endpoint in ("start", "end"):
        with_day = result.withColumn("day", F.floor(F.col(endpoint) / SECONDS_PER_DAY))
        joined = join_lookup(with_day, calendar, ["region", "day"], "left")
        cumulative_seconds = F.col("worked_before") + _covered_seconds(
            F.col("open"), F.col(endpoint)
        )
        result = joined.select(
            *result.columns, cumulative_seconds.alias(f"_at_{endpoint}")
        )
    return result.select(
        *spans.columns, (F.col("_at_end") - F.col("_at_start")).alias("desk_seconds")
    )


def _filter_valid_shifts(shifts: DataFrame) -> DataFrame:
    valid_hours = "weekday_no BETWEEN 1 AND 7 AND opens_minute BETWEEN 0 AND closes_minute - 1L AND closes_minute <= 1440"
    valid_zone = "try_make_timestamp(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"
    return stage(
        shifts.where(valid_hours)
        .where(valid_zone)
        .withColumn("region", F.initcap("region"))
        .distinct()
    ).rows


def _days_spanned(spans: DataFrame) -> DataFrame:
    """Return one row per `region` and Unix `day` for every bucket that overlaps one of the region's spans."""
    first_bucket, last_bucket = (
        F.floor(F.col(endpoint) / (SECONDS_PER_DAY * _DAYS_PER_BUCKET))
        for endpoint in ("start", "end")
    )
    buckets = spans.select(
        "region", F.explode(F.sequence(first_bucket, last_bucket)).alias("stretch")
    ).distinct()
    first_day = F.col("stretch") * _DAYS_PER_BUCKET
    days = F.explode(F.sequence(first_day, first_day + _DAYS_PER_BUCKET - 1)).alias(
        "day"
    )
    return stage(buckets.select("region", days)).rows


def _build_open_intervals(
    days: DataFrame, shifts: DataFrame, holidays: DataFrame
) -> DataFrame:
    """For regions with a desk, add each day's `open` intervals and `worked_before`, the open seconds on prior `days`."""
    days = days.join(shifts, "region", "left_semi")
    local_dates = days.withColumn(
        "date", F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1))
    )
    local_dates = local_dates.withColumn(
        "date", F.date_from_unix_date(F.col("date").cast("int"))
    )
    holiday_dates = holidays.select(
        F.initcap("region").alias("region"), F.col("holiday_date").alias("date")
    )
    non_holidays = local_dates.join(
        holiday_dates, ["region", "date"], "left_anti"
    ).withColumn("weekday_no", F.weekday("date") + 1)

    midnight = F.col("day") * SECONDS_PER_DAY
    clipped_interval = F.struct(
        F.greatest(_local_minute_to_unix_seconds("opens_minute"), midnight).alias(
            "opens"
        ),
        F.least(
            _local_minute_to_unix_seconds("closes_minute"), midnight + SECONDS_PER_DAY
        ).alias("closes"),
    )
    shifts_by_day = non_holidays.join(shifts, ["region", "weekday_no"]).groupBy(
        "region", "day"
    )
    calendar = days.join(
        shifts_by_day.agg(F.sort_array(F.collect_set(clipped_interval)).alias("open")),
        ["region", "day"],
        "left",
    )
    daily_seconds = _covered_seconds(F.col("open"), midnight + SECONDS_PER_DAY)
    cumulative_seconds = F.sum(daily_seconds).over(
        Window.partitionBy("region").orderBy("day")
    )
    return calendar.withColumn("worked_before", cumulative_seconds - daily_seconds)


def _local_minute_to_unix_seconds(minute_col: str) -> Column:
    """Convert a minute of the day on `date` in `time_zone` to Unix seconds. Minute 1440 is the next midnight."""
    local_time = F.expr(f"timestampadd(MINUTE, {minute_col}, CAST(date AS TIMESTAMP))")
    return F.unix_seconds(F.to_utc_timestamp(local_time, F.col("time_zone")))


def _covered_seconds(intervals: Column, cutoff: Column) -> Column:
    """Return the seconds before `cutoff` covered by the sorted `intervals`, counting overlaps once."""

    def make_state(seconds: Column, max_end: Column) -> Column:
        return F.struct(
            seconds.cast("long").alias("seconds"), max_end.cast("long").alias("reached")
        )

    def merge_interval(acc: Column, interval: Column) -> Column:
        end = F.least(interval["closes"], cutoff)
        added_seconds = F.greatest(
            end - F.greatest(interval["opens"], acc["reached"]), F.lit(0)
        )
        return make_state(
            acc["seconds"] + added_seconds, F.greatest(end, acc["reached"])
        )

    return F.zeroifnull(
        F.aggregate(intervals, make_state(F.lit(0), F.lit(None)), merge_interval)[
            "seconds"
        ]
    )
