"""Boundary and property-based tests for the cleaning steps and the five derived features."""

import math
from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import ticket, tickets
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from ticketmill import AS_CODED, CORRECTED, transform_tickets
from ticketmill.operators import cleaning
from ticketmill.reports.service_levels import breaches_by_plan
from ticketmill.schema import (
    CATEGORY_COLUMNS,
    LONG_TEXT_COLUMNS,
    TICKET_COLUMNS,
    MissingColumnsError,
)
from ticketmill.sources.tables import read_processed

FEATURES = [
    "is_resolved",
    "sla_breached",
    "sentiment_score",
    "csat_bucket",
    "resolution_speed",
]
HOURS_COLUMN = "resolution_time_hours"

tickets_strategy = st.lists(
    st.fixed_dictionaries(
        {
            **dict.fromkeys(
                CATEGORY_COLUMNS, st.none() | st.text("aB é_-", max_size=6)
            ),
            "sla_plan": st.sampled_from(
                ["gold", "STANDARD", "Platinum", "trial", None]
            ),
            HOURS_COLUMN: st.none() | st.floats(),
            "csat_score": st.none() | st.integers(-2, 8),
        }
    ),
    min_size=10,
    max_size=30,
)


def assert_column_mapping(spark, input_col, output_col, cases, rules=AS_CODED):
    """Assert that each raw `input_col` value in `cases` produces its expected `output_col` value."""
    raw = tickets(
        spark, *(ticket(repr(value), **{input_col: value}) for value in cases)
    )
    expected = [(repr(value), result) for value, result in cases.items()]
    assert_same_rows(
        transform_tickets(raw, rules).select("ticket_id", output_col), expected
    )


def test_defaults_fill_only_nulls(spark):
    assert_column_mapping(
        spark, "region", "region", {None: "Unknown", "": "", " ": " "}
    )
    assert_column_mapping(
        spark,
        "resolution_summary",
        "resolution_summary",
        {None: "Pending", "": "", "fixed IT": "fixed IT"},
    )
    assert_column_mapping(
        spark, HOURS_COLUMN, HOURS_COLUMN, {None: 0.0, math.nan: math.nan, -1.5: -1.5}
    )


def test_title_case_splits_only_on_spaces_and_does_not_trim(spark):
    cases = {
        "web form": "Web Form",
        "in_app": "In_app",
        "E-MAIL": "E-mail",
        "iOS": "Ios",
        "TÉLÉPHONE": "Téléphone",
        " two  gaps ": " Two  Gaps ",
        "a\tb": "A\tb",
        None: None,
    }
    assert_column_mapping(spark, "channel", "channel", cases)


def test_created_at_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2024-03-01 10:20:30",
        "2024-03-01T10:20:30.5",
        "2024-03-01T10:20:30Z",
        "2024-3-1T10:20:30",
        " 2024-03-01T10:20:30",
        "2023-02-29T00:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T23:59:60",
        "now",
        None,
    ]
    valid = {
        text: datetime.fromisoformat(text)
        for text in ("2024-02-29T23:59:59", "2024-03-31T02:30:00")
    }
    assert_column_mapping(
        spark, "created_at", "created_at", valid | dict.fromkeys(invalid)
    )


def test_strict_parsing_reports_invalid_timestamp_but_accepts_null(spark):
    assert (
        cleaning.parse_created_at(tickets(spark, ticket(created_at=None)), strict=True)
        .first()
        .created_at
        is None
    )
    with pytest.raises(SparkRuntimeException, match="yesterday"):
        cleaning.parse_created_at(
            tickets(spark, ticket(created_at="yesterday")), strict=True
        ).collect()


def test_parses_custom_timestamp_format(spark):
    parsed = cleaning.parse_created_at(
        tickets(spark, ticket(created_at="01.03.2024"), ticket()), "dd.MM.yyyy"
    )
    assert_same_rows(parsed.select("created_at"), [(datetime(2024, 3, 1),), (None,)])


def test_is_resolved_flags_only_resolved_status(spark):
    assert_column_mapping(
        spark,
        "status",
        "is_resolved",
        {"resolved": 1, "RESOLVED": 1, " resolved": 0, "closed": 0, None: 0},
    )


def test_sla_breach_requires_exceeding_known_plan_limit(spark):
    not_breached = [
        ("standard", 48),
        ("gold", 24),
        ("platinum", 8),
        ("gold", None),
        ("trial", 99),
        ("gold ", 99),
        (None, 99),
    ]
    breached = [
        ("standard", 48.01),
        ("GOLD", 24.01),
        ("platinum", 8.01),
        ("gold", math.nan),
    ]
    raw = [
        ticket(repr(case), sla_plan=case[0], resolution_time_hours=case[1])
        for case in not_breached + breached
    ]
    expected = [(repr(case), 0) for case in not_breached] + [
        (repr(case), 1) for case in breached
    ]
    assert_same_rows(
        transform_tickets(tickets(spark, *raw)).select("ticket_id", "sla_breached"),
        expected,
    )


def test_extreme_sentiment_is_scored_only_under_corrected_rules(spark):
    common_cases = {
        "negative": -1,
        "neutral": 0,
        "POSITIVE": 1,
        " positive": 0,
        "mixed": 0,
        None: 0,
    }
    extremes = {
        "very_negative": -2,
        "Very_Negative": -2,
        "very negative": -2,
        "VERY_POSITIVE": 2,
    }
    assert_column_mapping(
        spark,
        "customer_sentiment",
        "sentiment_score",
        common_cases | dict.fromkeys(extremes, 0),
    )
    assert_column_mapping(
        spark,
        "customer_sentiment",
        "sentiment_score",
        common_cases | extremes,
        CORRECTED,
    )


def test_invalid_csat_scores_have_null_bucket_under_corrected_rules(spark):
    valid = {1: "Detractor", 2: "Detractor", 3: "Neutral", 4: "Promoter", 5: "Promoter"}
    invalid = {-1: "Detractor", 0: "Detractor", 6: "Promoter", None: "Promoter"}
    assert_column_mapping(spark, "csat_score", "csat_bucket", valid | invalid)
    assert_column_mapping(
        spark, "csat_score", "csat_bucket", valid | dict.fromkeys(invalid), CORRECTED
    )


def test_resolution_speed_buckets_include_upper_bound(spark):
    buckets = {
        "Unresolved": [None, 0.0],
        "Fast": [-1.0, 0.01, 4.0],
        "Normal": [4.01, 24.0],
        "Slow": [24.01, 72.0],
        "Very Slow": [72.01, math.inf, math.nan],
    }
    assert_column_mapping(
        spark,
        HOURS_COLUMN,
        "resolution_speed",
        {hours: bucket for bucket, cases in buckets.items() for hours in cases},
    )


def test_applies_custom_rules(spark):
    rules = replace(
        AS_CODED,
        sla_hours={"Trial": 1},
        resolved_statuses=("Closed",),
        speed_bounds=(0.5, 1, 2),
    )
    row = transform_tickets(
        tickets(spark, ticket(sla_plan="trial", status="closed")), rules
    ).first()
    assert (row.sla_breached, row.is_resolved, row.resolution_speed) == (
        1,
        1,
        "Very Slow",
    )


def test_inferred_and_declared_schemas_produce_same_output(spark):
    declared = tickets(
        spark,
        ticket(resolution_time_hours=30),
        ticket("T2", resolution_time_hours=None),
    )
    inferred = declared.withColumns(
        {
            HOURS_COLUMN: F.col(HOURS_COLUMN).cast("int"),
            "created_at": F.to_timestamp("created_at"),
        }
    )
    assert transform_tickets(inferred).dtypes == transform_tickets(declared).dtypes
    assert_same_rows(transform_tickets(inferred), transform_tickets(declared))


def test_message_columns_are_optional_and_unknown_columns_pass_through(spark):
    raw = tickets(spark, ticket()).withColumn("team", F.lit("night shift"))
    expected = [
        *(name for name in TICKET_COLUMNS if name not in LONG_TEXT_COLUMNS),
        "team",
        *FEATURES,
    ]
    assert transform_tickets(raw).columns == expected
    assert transform_tickets(raw.drop(*LONG_TEXT_COLUMNS)).first().team == "night shift"


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        transform_tickets(tickets(spark).drop("region", "csat_score", "ticket_id"))
    assert exc_info.value.missing == ["region", "csat_score"]


@given(tickets_strategy)
def test_transform_preserves_row_count_and_is_idempotent(spark, rows):
    processed = transform_tickets(
        tickets(spark, *(ticket(f"T{i}", **row) for i, row in enumerate(rows)))
    )
    assert len(collect_rows(processed.dropna(subset=FEATURES))) == len(rows)
    assert_same_rows(transform_tickets(processed), processed)


def test_transform_plan_has_no_shuffle_python_udfs_or_message_columns(
    spark, small_tables
):
    plan = get_executed_plan(read_processed(spark, small_tables))
    assert not any(
        term in plan for term in ("Exchange", "Python", "Arrow", *LONG_TEXT_COLUMNS)
    )


def test_report_prunes_unused_columns(spark, small_tables):
    plan = get_executed_plan(breaches_by_plan(read_processed(spark, small_tables)))
    assert (
        "ReadSchema: struct<status:string,sla_plan:string,resolution_time_hours:double>"
        in plan
    )
