"""Builders for small test inputs. All tickets, customers, files and notifications are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyarrow import Table
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import collect_rows
from ticketmill.schema import (
    MESSAGE_SCHEMA,
    TICKET_COLUMNS,
    TICKET_SCHEMA,
    UPDATE_SCHEMA,
    UPLOAD_SCHEMA,
)

START = datetime(2025, 7, 1, tzinfo=UTC)

_DEFAULT_TICKET = {
    "created_at": "2024-03-01T10:20:30",
    "priority": "low",
    "status": "resolved",
    "channel": "chat",
    "customer_id": "C1",
    "customer_segment": "individual",
    "sla_plan": "gold",
    "region": "eu",
    "product_area": "billing",
    "issue_type": "defect",
    "platform": "web",
    "resolution_time_hours": 2.5,
    "reopened": 0,
    "resolution_summary": "Fixed",
    "csat_score": 4,
    "customer_sentiment": "neutral",
    "initial_message": "It broke",
    "agent_first_reply": "On it",
    "extra_col": 1,
}


def ticket(ticket_id: str | None = "T1", **values) -> dict:
    return {"ticket_id": ticket_id, **_DEFAULT_TICKET, **values}


def version(
    update_id: int, ticket_id: str | None, hour: float, delay_hours: float = 0, **values
) -> dict:
    exported_at = START + timedelta(hours=hour)
    timestamps = {
        "exported_at": exported_at,
        "arrived_at": exported_at + timedelta(hours=delay_hours),
    }
    return {"update_id": update_id, **timestamps, **ticket(ticket_id, **values)}


def upload(upload_id: int, key: str, content: str = "", second: float = 0) -> dict:
    uploaded_at = START + timedelta(seconds=second)
    return {
        "upload_id": upload_id,
        "object_key": key,
        "uploaded_at": uploaded_at,
        "content": content,
    }


def make_message(event_id: int, payload: str, second: float = 0) -> dict:
    return {
        "event_id": event_id,
        "received_at": START + timedelta(seconds=second),
        "payload": payload,
    }


def make_s3_notification(*keys: str, sequencer: str = "A") -> str:
    s3_entities = (
        {"bucket": {"name": "store"}, "object": {"key": key, "sequencer": sequencer}}
        for key in keys
    )
    return json.dumps(
        {
            "Records": [
                {"eventTime": START.isoformat(), "s3": entity} for entity in s3_entities
            ]
        }
    )


def csv_text(*rows: dict, columns=TICKET_COLUMNS, line_end: str = "\r\n") -> str:
    lines = []
    for values in (
        columns,
        *([row.get(name.lower()) for name in columns] for row in rows),
    ):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


def arrow_table(rows, schema: StructType) -> Table:
    return Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Uses Arrow so that downstream jobs don't need Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(arrow_table(records, schema), schema)


def tickets(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, TICKET_SCHEMA)


def updates(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, UPDATE_SCHEMA)


def uploads(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, UPLOAD_SCHEMA)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, MESSAGE_SCHEMA)


def write_files(root, files: dict[str, str | bytes]) -> None:
    for key, content in files.items():
        path = Path(root, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def with_failing_row(rows: DataFrame) -> DataFrame:
    """Append a row that raises an error when evaluated, failing its task."""
    failing_df = rows.sparkSession.range(1).select(
        F.raise_error("made to fail").cast("string").alias("ticket_id")
    )
    return rows.unionByName(failing_df, allowMissingColumns=True)


def values(rows: DataFrame, column: str = "ticket_id") -> list:
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (value for (value,) in collect_rows(rows.select(column))),
        key=lambda value: (value is None, value),
    )
