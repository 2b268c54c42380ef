"""Ticket model training with a time-based split: train on earlier tickets and hold out later ones for evaluation."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.times import timestamp_lit
from ticketmill.lake import Lake
from ticketmill.models.base import NothingToLearn, TicketModel

TRAINING_END = datetime(2025, 1, 1, tzinfo=UTC)

_log = logging.getLogger(__name__)


def is_in_training_period() -> Column:
    return F.col("created_at") < timestamp_lit(TRAINING_END)


def train_and_save_model(
    model_cls: type[TicketModel], standardized: DataFrame
) -> tuple[TicketModel, str]:
    """Train and save a model, returning it with its scratch path. Without training data, it predicts its prior."""
    try:
        model = model_cls.fit(standardized.where(is_in_training_period()))
    except NothingToLearn as exc:
        _log.warning("%s; predicting %r for every ticket", exc, model_cls.prior)
        model = model_cls.untrained()
    model_path = Lake.scratch(standardized.sparkSession).path(
        "models", model_cls.__name__
    )
    model.save(model_path)
    return model, model_path
