"""Cluster customers by their support usage."""

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.tickets import to_flag, was_reopened
from ticketmill.models.base import NothingToLearn
from ticketmill.reports.customers import drop_missing_customer_ids
from ticketmill.workspace import stage

BEHAVIOUR_FEATURES = ("log_tickets", "open_share", "slow_share", "reopen_share")
SLOW_HOURS = 24


def build_customer_features(tickets: DataFrame) -> DataFrame:
    """Aggregate raw tickets into each customer's log ticket count and shares of open, slow and reopened tickets."""
    hours = F.col("resolution_time_hours")
    return (
        drop_missing_customer_ids(tickets)
        .groupBy("customer_id")
        .agg(
            F.log10(F.count("*")).alias("log_tickets"),
            F.avg(to_flag(hours.isNull())).alias("open_share"),
            F.avg(to_flag(hours > SLOW_HOURS)).alias("slow_share"),
            F.avg(to_flag(was_reopened())).alias("reopen_share"),
        )
    )


def fit_clusters(
    customer_features: DataFrame, num_clusters: int = 5, seed: int = 0
) -> PipelineModel:
    """Fit k-means on unscaled features. Duplicate feature vectors are common and are merged into weighted points."""
    points = stage(customer_features.groupBy(*BEHAVIOUR_FEATURES).count())
    if not points.count:
        raise NothingToLearn("there are no customers to cluster")
    assembler = VectorAssembler(
        inputCols=list(BEHAVIOUR_FEATURES), outputCol="features"
    )
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_no",
        seed=seed,
        solver="row",
    )
    return PipelineModel([assembler, kmeans.fit(assembler.transform(points.rows))])


def assign_clusters(model: PipelineModel, customer_features: DataFrame) -> DataFrame:
    """Add `cluster_no`, the index of the nearest cluster centre."""
    return model.transform(customer_features).drop("features")


def cluster_centres(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the feature values of each cluster centre."""
    centres = model.stages[-1].clusterCenters()
    rows = [
        {"cluster_no": index, **dict(zip(BEHAVIOUR_FEATURES, centre))}
        for index, centre in enumerate(centres)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
