"""Customer satisfaction (CSAT) and sentiment reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.numbers import correlation, exact
from ticketmill.functions.tickets import (
    valid_csat_score,
    sentiment_level,
    valid_resolution_hours,
)
from ticketmill.operators.raking import rake
from ticketmill.operators.windows import with_running_aggregates, sum_after, sum_before
from ticketmill.rules import NEUTRAL_RATING, RATINGS

WEIGHTING_MARGINS = ("customer_segment", "channel", "region")
WEIGHTING_SWEEPS = 20


def mean_sentiment(processed: DataFrame, key: str = "product_area") -> DataFrame:
    """Return the mean stored sentiment score and the mean corrected (as documented) score per `key` value."""
    return processed.groupBy(key).agg(
        F.count("*").alias("tickets"),
        F.avg("sentiment_score").alias("mean_score"),
        F.avg(F.coalesce(sentiment_level(), F.lit(0))).alias("mean_corrected_score"),
    )


def buckets_by_speed(processed: DataFrame) -> DataFrame:
    """Count all tickets, and those without a valid rating, per resolution speed and CSAT bucket."""
    counts = processed.groupBy("resolution_speed", "csat_bucket").agg(
        F.count("*").alias("tickets"),
        F.count_if(valid_csat_score().isNull()).alias("unrated"),
    )
    speed_total = F.sum("tickets").over(Window.partitionBy("resolution_speed"))
    return counts.withColumn("share_of_speed", F.col("tickets") / speed_total)


def rating_correlations(
    processed: DataFrame, key: str = "customer_segment"
) -> DataFrame:
    """Return the net score and the rating's correlation with hours (Spearman) and reopening (Pearson) per `key`.

    Rated tickets are pre-aggregated by distinct duration. A duration's centered average rank is half the
    difference between the ticket counts below and above it, which avoids sorting individual tickets.
    """
    score = F.col("csat_score")
    reopened = F.col("reopened")
    has_hours = valid_resolution_hours().isNotNull()
    moments = {
        "n": F.lit(1),
        "x": score,
        "y": reopened,
        "xx": score * score,
        "xy": score * reopened,
    }
    durations = (
        processed.where(valid_csat_score().isNotNull())
        .groupBy(key, valid_resolution_hours().alias("hours"))
        .agg(
            F.count("*").alias("rated"),
            F.sum(F.signum(score - NEUTRAL_RATING)).alias("net"),
            F.count_if(has_hours).alias("timed"),
            *(
                F.count_if(has_hours & (score == rating)).alias(f"timed_{rating}")
                for rating in RATINGS
            ),
            *(
                F.sum(F.when(reopened.isin(0, 1), term)).alias(name)
                for name, term in moments.items()
            ),
        )
    )
    ranked = with_running_aggregates(
        durations, [key], ["hours"], below=sum_before("timed"), above=sum_after("timed")
    )

    hours_rank = (F.col("below") - F.col("above")) / 2
    counts = [F.col(f"timed_{rating}") for rating in RATINGS]
    totals = [F.sum(count) for count in counts]
    score_ranks = [
        (sum(totals[:i]) - sum(totals[i + 1 :])) / 2 for i in range(len(totals))
    ]
    spearman = correlation(
        sum(
            rank * F.sum(count * hours_rank) for rank, count in zip(score_ranks, counts)
        ),
        sum(rank * rank * total for rank, total in zip(score_ranks, totals)),
        F.sum(hours_rank * hours_rank * F.col("timed")),
    )
    n, x, y, xx, xy = (exact(F.sum(name)) for name in moments)
    pearson = correlation(n * xy - x * y, n * xx - x * x, n * y - y * y)
    return ranked.groupBy(key).agg(
        F.sum("rated").alias("rated"),
        (F.sum("net") / F.sum("rated")).alias("net_score"),
        spearman.alias("hours_corr"),
        pearson.alias("reopened_corr"),
    )


def response_weights(processed: DataFrame) -> DataFrame:
    """Compute a nonresponse `weight` per segment, channel and region by raking rated counts to ticket totals."""
    cells = processed.groupBy(*WEIGHTING_MARGINS).agg(
        F.count("*").alias("tickets"),
        F.count(valid_csat_score()).alias("rated"),
        F.avg(valid_csat_score()).alias("mean_csat"),
    )
    return rake(
        cells.where(F.col("rated") > 0),
        WEIGHTING_MARGINS,
        "rated",
        "tickets",
        WEIGHTING_SWEEPS,
    )
