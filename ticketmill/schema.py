"""Input schemas and the column groups used by the business rules."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TICKET_SCHEMA = StructType(
    [
        StructField("ticket_id", StringType()),
        StructField("created_at", StringType()),
        StructField("priority", StringType()),
        StructField("status", StringType()),
        StructField("channel", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_segment", StringType()),
        StructField("sla_plan", StringType()),
        StructField("region", StringType()),
        StructField("product_area", StringType()),
        StructField("issue_type", StringType()),
        StructField("platform", StringType()),
        StructField("resolution_time_hours", DoubleType()),
        StructField("reopened", IntegerType()),
        StructField("resolution_summary", StringType()),
        StructField("csat_score", IntegerType()),
        StructField("customer_sentiment", StringType()),
        StructField("initial_message", StringType()),
        StructField("agent_first_reply", StringType()),
        StructField("extra_col", IntegerType()),
    ]
)
TICKET_COLUMNS = tuple(TICKET_SCHEMA.names)

# Categorical columns, normalized so that dashboards group their values consistently.
CATEGORY_COLUMNS = (
    "priority",
    "status",
    "channel",
    "customer_segment",
    "sla_plan",
    "region",
    "product_area",
    "issue_type",
    "platform",
    "customer_sentiment",
)

# Message bodies, which stay in the raw layer.
LONG_TEXT_COLUMNS = ("initial_message", "agent_first_reply")

# Columns derived by the transform.
FEATURE_COLUMNS = (
    "is_resolved",
    "sla_breached",
    "sentiment_score",
    "csat_bucket",
    "resolution_speed",
)

# Columns the business rules depend on. Input missing any of them cannot be loaded.
REQUIRED_COLUMNS = tuple(
    name
    for name in TICKET_COLUMNS
    if name
    not in ("ticket_id", "customer_id", "reopened", "extra_col", *LONG_TEXT_COLUMNS)
)

# One row per updated version of a ticket.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("exported_at", TimestampType()),
        StructField("arrived_at", TimestampType()),
        *TICKET_SCHEMA,
    ]
)

# A ticket's versions are ordered by these columns, never by arrival time.
VERSION_ORDER = ("exported_at", "update_id")

# One row per file upload to the object store.
UPLOAD_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("object_key", StringType()),
        StructField("uploaded_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

# Uploads with the same object key are ordered by these columns.
UPLOAD_ORDER = ("uploaded_at", "upload_id")

# One row per delivery of an object store notification.
MESSAGE_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"input lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Raise `MissingColumnsError` listing all missing required columns, if any. Checks only the schema."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike one created from an empty list, it starts no Python workers."""
    return spark.range(0).select().to(schema.toNullable())
