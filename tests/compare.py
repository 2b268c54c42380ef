"""Helpers for comparing results as multisets of rows, with a small floating-point tolerance."""

import math
import re
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ticketmill.session import settings_applied

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection and load the input tables referenced in `sql`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if re.search(rf"\b{path.stem}\b", sql):
            files = str(path / "*.parquet" if path.is_dir() else path)
            connection.execute(
                f"CREATE TABLE {path.stem} AS FROM read_parquet(?)", [files]
            )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC regardless of the system time zone."""
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB result of `sql`."""
    with connect(data_dir, sql) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types)), (
            actual.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its Parquet scans."""
    with settings_applied(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by the jobs that `action` triggers."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]
