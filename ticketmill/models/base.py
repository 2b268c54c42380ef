"""Shared fitting, saving, loading and scoring logic for the supervised ticket models."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.workspace import stage

# Label and sample weight columns used to fit the pipeline stages.
LABEL_COLUMN = "label"
WEIGHT_COLUMN = "weight"

# Columns that identify the ticket in scored output.
ID_COLUMNS = ("ticket_id", "created_at")


class NothingToLearn(ValueError):
    """Raised when the training data contains no usable examples."""


class TicketModel(ABC):
    """Base class for models fitted on standardized tickets (see `cleaning.standardize`).

    Attributes:
        actual: Name of the ground truth column in scored output.
        predicted: Name of the prediction column.
        prior: Fallback prediction when there is no training data.
    """

    actual: ClassVar[str]
    predicted: ClassVar[str]
    prior: ClassVar[float | str]

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @classmethod
    @abstractmethod
    def truth(cls) -> Column:
        """Return the ground truth expression, which is null for unlabelled tickets."""

    @classmethod
    @abstractmethod
    def inputs(cls) -> dict[str, Column]:
        """Return all feature expressions the model may use, keyed by the column names its stages read."""

    @classmethod
    @abstractmethod
    def stages(cls) -> list:
        """Return the MLlib pipeline stages to fit on the inputs, `LABEL_COLUMN` and `WEIGHT_COLUMN`."""

    @abstractmethod
    def outcome(self) -> Column:
        """Return the prediction expression, derived from the pipeline's output columns."""

    @classmethod
    def examples(cls, labelled: DataFrame) -> DataFrame:
        """Aggregate identical rows into weighted training examples to reduce the cost of each training pass."""
        return labelled.groupBy(*labelled.columns).agg(
            F.count("*").cast("double").alias(WEIGHT_COLUMN)
        )

    @classmethod
    def fit(cls, tickets: DataFrame) -> Self:
        """Fit the model on all labelled tickets."""
        features = (expr.alias(name) for name, expr in cls.inputs().items())
        examples = stage(
            cls.examples(
                tickets.where(cls.truth().isNotNull()).select(
                    cls.truth().alias(LABEL_COLUMN), *features
                )
            )
        )
        if not examples.count:
            raise NothingToLearn(f"no training ticket has a known {cls.actual}")
        return cls(Pipeline(stages=cls.stages()).fit(examples.rows))

    @classmethod
    def untrained(cls) -> Self:
        """Return a model that predicts its `prior` for every ticket."""
        return cls(PipelineModel([]))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self.pipeline.save(path)

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Add the prediction column to a batch or streaming DataFrame of tickets."""
        prediction = self.outcome() if self.pipeline.stages else F.lit(self.prior)
        scored = self.pipeline.transform(tickets.withColumns(self.inputs()))
        return scored.select(*tickets.columns, prediction.alias(self.predicted))

    def score(
        self, tickets: DataFrame, passthrough_columns: tuple[str, ...] = ID_COLUMNS
    ) -> DataFrame:
        """Return one row per ticket with `passthrough_columns`, the ground truth if known, and the prediction."""
        return self.predict(tickets).select(
            *passthrough_columns, self.truth().alias(self.actual), self.predicted
        )
