"""Readers for the input tables, each stored as `<name>.parquet` in one directory.

- `tickets`: the raw ticket export, as defined by `schema.TICKET_SCHEMA`. It has no primary key.
- `ticket_updates`: later full-row versions: `update_id`, `exported_at`, `arrived_at` and the ticket columns.
- `upload_files`: the upload archive: `upload_id`, `object_key`, `uploaded_at`, `content`.
- `upload_events`: object store notifications: `event_id`, `received_at`, `payload`.
- `office_hours`: support desk shifts: `region`, `time_zone`, `weekday_no`, `opens_minute`, `closes_minute`.
- `office_holidays`: the days on which a support desk is closed: `region`, `holiday_date`.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.cleaning import standardize
from ticketmill.operators.transform import transform_tickets
from ticketmill.session import configure
from ticketmill.sources import paths


def table_path(data_dir: str, name: str) -> str:
    return paths.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session settings that the jobs depend on, then read one input table."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def read_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `tickets` and apply the transformations that produce the processed table."""
    return transform_tickets(read_table(spark, data_dir, "tickets"))


def read_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `tickets` with standardized categories and timestamps, for jobs that need its messages or nulls."""
    return standardize(read_table(spark, data_dir, "tickets"))
