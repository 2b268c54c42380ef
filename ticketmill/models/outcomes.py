"""Linear models that predict ticket outcomes from categorical features.

Categories are hashed into a fixed number of features. No vocabulary is collected, and null or unseen
values do not contribute to the prediction.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.tickets import (
    valid_csat_score,
    sentiment_level,
    sla_limit_hours,
    valid_resolution_hours,
)
from ticketmill.models.base import LABEL_COLUMN, WEIGHT_COLUMN, TicketModel
from ticketmill.rules import DETRACTOR_MAX

CREATION_TIME_COLUMNS = (
    "priority",
    "channel",
    "customer_segment",
    "sla_plan",
    "region",
    "product_area",
    "issue_type",
    "platform",
)

_NUM_FEATURES = 1 << 12
_TRAINING_PARAMS = {
    "weightCol": WEIGHT_COLUMN,
    "regParam": 1e-3,
    "maxIter": 50,
    "tol": 1e-5,
}


def _normalize_category(column_name: str) -> Column:
    """Lowercase and trim a category and replace `_` with a space, merging variants that title-casing leaves."""
    return F.translate(F.lower(F.trim(column_name)), "_", " ")


def _creation_time_features() -> dict[str, Column]:
    return {
        **{f"in_{name}": _normalize_category(name) for name in CREATION_TIME_COLUMNS},
        "in_weekday": F.weekday("created_at").cast("string"),
    }


class _RiskModel(TicketModel):
    predicted = "risk"
    prior = 0.5

    @classmethod
    def stages(cls) -> list:
        hasher = FeatureHasher(
            inputCols=list(cls.inputs()),
            outputCol="features",
            numFeatures=_NUM_FEATURES,
        )
        return [hasher, LogisticRegression(family="binomial", **_TRAINING_PARAMS)]

    def outcome(self) -> Column:
        return vector_to_array(F.col("probability"))[1]


class BreachRiskModel(_RiskModel):
    """Predicts, at creation time, the probability that a ticket will breach its SLA."""

    actual = "breached"

    @classmethod
    def truth(cls) -> Column:
        return (valid_resolution_hours() > sla_limit_hours()).cast("int")

    @classmethod
    def inputs(cls) -> dict[str, Column]:
        return _creation_time_features()


class DetractorRiskModel(_RiskModel):
    """Predicts the probability of a low CSAT score from a ticket's creation-time and outcome features."""

    actual = "detractor"

    @classmethod
    def truth(cls) -> Column:
        return (valid_csat_score() <= DETRACTOR_MAX).cast("int")

    @classmethod
    def inputs(cls) -> dict[str, Column]:
        return {
            **_creation_time_features(),
            "in_status": _normalize_category("status"),
            "in_sentiment": sentiment_level().cast("string"),
            "in_reopened": F.col("reopened").cast("string"),
            "in_breached": BreachRiskModel.truth().cast("string"),
            "in_hours_magnitude": F.floor(F.log2(valid_resolution_hours())).cast(
                "string"
            ),
        }


class ResolutionHoursModel(TicketModel):
    """Predicts resolution hours at creation time. Durations vary multiplicatively, so the label is log-transformed."""

    actual = "actual_hours"
    predicted = "predicted_hours"
    prior = 24.0

    @classmethod
    def truth(cls) -> Column:
        return valid_resolution_hours()

    @classmethod
    def inputs(cls) -> dict[str, Column]:
        return _creation_time_features()

    @classmethod
    def examples(cls, labelled: DataFrame) -> DataFrame:
        """Average the log label per feature combination. Weighting by count preserves the least squares solution."""
        return labelled.groupBy(*cls.inputs()).agg(
            F.avg(F.log(LABEL_COLUMN)).alias(LABEL_COLUMN),
            F.count("*").alias(WEIGHT_COLUMN),
        )

    @classmethod
    def stages(cls) -> list:
        hasher = FeatureHasher(
            inputCols=list(cls.inputs()),
            outputCol="features",
            numFeatures=_NUM_FEATURES,
        )
        return [hasher, LinearRegression(solver="l-bfgs", **_TRAINING_PARAMS)]

    def outcome(self) -> Column:
        # Clamp the exponent so the double cannot underflow to zero or overflow to infinity.
        return F.exp(F.greatest(F.least("prediction", F.lit(700.0)), F.lit(-700.0)))
