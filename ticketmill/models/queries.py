"""Model queries over the `tickets` table in `data_dir`.

Each model is trained on earlier tickets, saved to a scratch lake, and applied to unseen tickets.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.tickets import sla_limit_hours
from ticketmill.lake import Lake
from ticketmill.models import clusters
from ticketmill.models.base import ID_COLUMNS, NothingToLearn, TicketModel
from ticketmill.models.forecast import forecast_volume
from ticketmill.models.message_labels import IssueTypeModel, MessageSentimentModel
from ticketmill.models.outcomes import (
    BreachRiskModel,
    DetractorRiskModel,
    ResolutionHoursModel,
)
from ticketmill.models.topics import TopicModel
from ticketmill.models.training import is_in_training_period, train_and_save_model
from ticketmill.operators.cleaning import drop_null_created_at
from ticketmill.sources.tables import read_processed, read_standardized, read_table
from ticketmill.workspace import stage


def _read_dated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_created_at(read_standardized(spark, data_dir))


def _filter_has_message(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.isnotnull("initial_message"))


def _train_and_predict(
    model_class: type[TicketModel],
    tickets: DataFrame,
    scoring_filter: Column,
    passthrough_columns: tuple[str, ...] = ID_COLUMNS,
) -> DataFrame:
    """Fit a model on the training period, save it, and score the tickets that match `scoring_filter`."""
    model, _ = train_and_save_model(model_class, tickets)
    return model.score(tickets.where(scoring_filter), passthrough_columns)


def breach_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SLA breach risk for each holdout ticket whose plan has an SLA limit."""
    tickets = _read_dated_tickets(spark, data_dir).where(sla_limit_hours().isNotNull())
    return _train_and_predict(
        BreachRiskModel, tickets, ~is_in_training_period(), (*ID_COLUMNS, "sla_plan")
    )


def resolution_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict resolution hours for each holdout ticket."""
    return _train_and_predict(
        ResolutionHoursModel,
        _read_dated_tickets(spark, data_dir),
        ~is_in_training_period(),
    )


def issue_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the issue type for each holdout ticket that has a message."""
    return _train_and_predict(
        IssueTypeModel,
        _filter_has_message(_read_dated_tickets(spark, data_dir)),
        ~is_in_training_period(),
    )


def message_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for holdout messages and for training-period messages with no recorded sentiment."""
    tickets = _filter_has_message(_read_dated_tickets(spark, data_dir))
    return _train_and_predict(
        MessageSentimentModel,
        tickets,
        ~is_in_training_period() | MessageSentimentModel.truth().isNull(),
    )


def detractor_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict detractor risk for holdout tickets and for unrated training-period tickets."""
    return _train_and_predict(
        DetractorRiskModel,
        _read_dated_tickets(spark, data_dir),
        ~is_in_training_period() | DetractorRiskModel.truth().isNull(),
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2025, 6, 1),
) -> DataFrame:
    """Return forecast and actual daily ticket volume per region for the 28 days after `last`."""
    return forecast_volume(read_processed(spark, data_dir), first, last)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's behaviour features and cluster, and write the five cluster centres to a table."""
    customer_features = stage(
        clusters.build_customer_features(read_table(spark, data_dir, "tickets"))
    ).rows
    try:
        model = clusters.fit_clusters(customer_features)
    except NothingToLearn:
        return customer_features.withColumn("cluster_no", F.lit(0))
    Lake.scratch(spark).table("customer_clusters", "models").replace(
        clusters.cluster_centres(spark, model)
    )
    return clusters.assign_clusters(model, customer_features)


def message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant topic of each ticket's message, along with its assigned product area and issue type."""
    tickets = read_standardized(spark, data_dir).select(
        "ticket_id", "product_area", "issue_type", "initial_message"
    )
    topic_model = TopicModel.fit(tickets)
    topic_model.save(Lake.scratch(spark).table("themes", "models"))
    return topic_model.assign(tickets).drop("initial_message")
