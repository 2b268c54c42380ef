"""Forecast daily ticket volume per region using a linear trend with multiplicative day-of-week seasonality.

The model is fitted with window aggregates over one row per region and day, so the cost of fitting is independent of
the number of tickets.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.operators.calendar import fill_missing_days
from ticketmill.operators.cleaning import drop_null_created_at

# Volume exceeding the forecast by this fraction plus this many Poisson standard deviations is attributed to an outage.
_OUTAGE_MIN_RATIO = 0.1
_OUTAGE_STDDEV_THRESHOLD = 3


def forecast_volume(
    processed: DataFrame, train_start: date, train_end: date, horizon_days: int = 28
) -> DataFrame:
    """Fit on tickets created from `train_start` to `train_end`, and forecast the next `horizon_days` per region.

    The model is fitted twice; the second fit caps outage spikes at the upper bound of normal volume. `actual`
    is included for comparison and does not affect `forecast`.
    """
    day = F.col("forecast_day")
    actual = F.col("actual")
    by_day = drop_null_created_at(processed).groupBy(
        "region", F.to_date("created_at").alias("forecast_day")
    )
    daily_counts = by_day.agg(F.count("*").alias("actual"))
    series = (
        fill_missing_days(
            daily_counts,
            ["region"],
            "forecast_day",
            train_start,
            train_end + timedelta(horizon_days),
        )
        .withColumn(
            "since", F.min(F.when(actual > 0, day)).over(Window.partitionBy("region"))
        )
        .where(F.col("since") <= train_end)
        .withColumn("observed", F.when(day.between(F.col("since"), train_end), actual))
    )
    expected = F.col("forecast")
    observed = F.col("observed")
    upper_bound = expected * (
        1 + _OUTAGE_MIN_RATIO
    ) + _OUTAGE_STDDEV_THRESHOLD * F.sqrt(expected + 1)
    capped_series = _fit_and_predict(series).withColumn(
        "observed", F.when(observed > upper_bound, upper_bound).otherwise(observed)
    )
    return (
        _fit_and_predict(capped_series)
        .where(day > train_end)
        .select("region", "forecast_day", "actual", "forecast")
    )


def _fit_and_predict(series: DataFrame) -> DataFrame:
    """Fit on the days with an `observed` count and set `forecast` for every day."""
    region_window = Window.partitionBy("region")
    weekday_window = Window.partitionBy("region", F.weekday("forecast_day"))
    seasonal_index = F.try_divide(
        F.avg("observed").over(weekday_window), F.avg("observed").over(region_window)
    )
    level = F.try_divide("observed", "profile")
    epoch_day = F.unix_date("forecast_day")
    slope = F.coalesce(F.regr_slope(level, epoch_day).over(region_window), F.lit(0.0))
    trend = F.avg(level).over(region_window) + slope * (
        epoch_day - F.regr_avgx(level, epoch_day).over(region_window)
    )
    return series.withColumn(
        "profile", F.coalesce(seasonal_index, F.lit(1.0))
    ).withColumn("forecast", F.col("profile") * F.greatest(trend, F.lit(0.0)))
