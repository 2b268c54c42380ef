"""Tests for data-quality audits, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.awkward_tables import LARGE_TABLE_CONF
from tests.builders import (
    csv_text,
    make_df,
    make_message,
    messages,
    make_s3_notification,
    ticket,
    tickets,
    updates,
    upload,
    uploads,
    version,
)
from tests.compare import assert_same_rows, count_shuffled_rows
from ticketmill import transform_tickets
from ticketmill.quality import categories, profiles, repeats, rule_effects
from ticketmill.quality.updates import lateness_by_day, preview_merge
from ticketmill.quality.uploads import (
    classify_uploads,
    notification_delays,
    reconcile_load,
    reconcile_notifications,
)
from ticketmill.session import settings_applied


def test_spelling_audit_reports_variants_left_after_normalization(spark):
    spellings = ["on_hold", "ON_HOLD", "on hold", "on hold", "open", None]
    audit_df = categories.audit_spellings(
        tickets(spark, *(ticket(status=status) for status in spellings))
    )
    variants = [
        ("on_hold", "On_hold", 1, 2),
        ("ON_HOLD", "On_hold", 1, 2),
        ("on hold", "On Hold", 2, 2),
    ]
    assert_same_rows(
        audit_df.where("column_name = 'status'").drop("column_name"),
        [*variants, ("open", "Open", 1, 1)],
    )


def test_drift_is_measured_only_between_consecutive_months(spark):
    channels = {
        "01": ["chat", "phone"],
        "02": ["chat", "chat", "chat", None],
        "04": ["fax"],
    }
    rows = (
        ticket(created_at=f"2024-{month}-05T00:00:00", channel=channel)
        for month in channels
        for channel in channels[month]
    )
    drift_df = categories.monthly_drift(transform_tickets(tickets(spark, *rows)))
    assert_same_rows(
        drift_df.where("distance > 0"), [("channel", date(2024, 2, 1), 0.5, 1)]
    )


def test_profile_distinguishes_nulls_from_blanks(spark):
    df = make_df(
        spark,
        [("", 0.0), (" ", -0.0), ("é" * 70, None), (None, 1.0)],
        "text string, number double",
    )
    assert_same_rows(
        profiles.profile_columns(df),
        [("text", 4, 1, 2, 3, 70), ("number", 4, 1, 0, 2, None)],
    )


def test_duplicate_summary_lists_differing_columns(spark):
    rows = (
        ticket("T1"),
        ticket("T1"),
        ticket("T1", status=None, region="na"),
        *[ticket("T2"), ticket(None)] * 2,
    )
    summary_df = repeats.summarize_duplicates(tickets(spark, *rows, ticket("T3")))
    assert_same_rows(summary_df, [("T1", 3, 2, "status,region"), ("T2", 2, 1, "")])


def test_reports_preset_differences_and_resolution_conflicts(spark):
    edge_case_ticket = ticket(
        customer_sentiment="very positive", csat_score=None, resolution_time_hours=None
    )
    tickets_df = tickets(spark, edge_case_ticket, edge_case_ticket, ticket())
    expected_diffs = [
        ("sentiment_score", "0", "2", 2, True),
        ("csat_bucket", "Promoter", None, 2, True),
    ]
    assert_same_rows(
        rule_effects.compare_presets(tickets_df).where("differs"), expected_diffs
    )
    expected_crosstab = [
        ("Resolved", "Unresolved", False, 2, True),
        ("Resolved", "Fast", False, 1, False),
    ]
    assert_same_rows(
        rule_effects.resolution_conflicts(transform_tickets(tickets_df)),
        expected_crosstab,
    )


def test_merge_preview_reports_outcome_per_ticket(spark):
    target_df = tickets(
        spark,
        ticket("same"),
        ticket("other"),
        ticket("twice"),
        ticket("twice", status="open"),
    )
    changes = {
        "same": {"status": "RESOLVED"},
        "other": {"status": "open"},
        "twice": {},
        "new": {},
    }
    batch_df = updates(
        spark,
        *(
            version(n, ticket_id, 0, **changes[ticket_id])
            for n, ticket_id in enumerate(changes)
        ),
    )
    expected = [
        ("same", "unchanged", None),
        ("twice", "ambiguous", None),
        ("new", "added", None),
    ]
    preview_df = preview_merge(transform_tickets(target_df), batch_df)
    assert_same_rows(
        preview_df, [*expected, ("other", "changed", "status,is_resolved")]
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["small batch", "large batch"]
)
def test_merge_preview_handles_nulls_duplicates_and_empty_inputs(spark, settings):
    overrides = {"status": None, "resolution_time_hours": float("nan")}
    rows = (
        ticket(None),
        ticket(""),
        *[ticket("odd", **overrides)] * 40,
        ticket("split"),
        ticket("split", extra_col=None),
    )
    target_df = transform_tickets(tickets(spark, *rows))
    versions = (
        version(1, None, 0),
        version(2, "", 1, channel=None),
        version(3, "", 0),
        version(4, "split", 0),
    )
    batch_df = updates(
        spark,
        *versions,
        *versions,
        version(5, "odd", 0),
        version(6, "odd", 0, **overrides),
    )
    expected = [
        ("", "changed", "channel"),
        ("odd", "unchanged", None),
        ("split", "ambiguous", None),
    ]
    with settings_applied(spark, settings):
        assert_same_rows(preview_merge(target_df, batch_df), expected)
        assert_same_rows(
            preview_merge(target_df.limit(0), batch_df),
            [(ticket_id, "added", None) for ticket_id, *_ in expected],
        )
        assert_same_rows(preview_merge(target_df, batch_df.limit(0)), [])


def test_merge_preview_matches_join_keys_of_different_types(spark, as_if_large):
    target_df = transform_tickets(tickets(spark, ticket("7")))
    long_id_df = target_df.withColumn("ticket_id", target_df.ticket_id.cast("long"))
    batch_df = updates(spark, version(1, "7", 0))
    preview_df = preview_merge(
        long_id_df, batch_df.withColumn("ticket_id", batch_df.ticket_id.cast("int"))
    )
    assert_same_rows(preview_df, [(7, "unchanged", None)])


def test_merge_preview_shuffles_few_target_rows_when_batch_is_too_large_to_broadcast(
    spark, as_if_large
):
    target_df = transform_tickets(
        tickets(spark, *(ticket(f"T{n}") for n in range(4000)))
    )
    batch_df = updates(spark, *(version(n, f"T{n}", 0) for n in range(40)))
    expected = [(f"T{n}", "unchanged", None) for n in range(40)]
    assert (
        count_shuffled_rows(
            spark,
            lambda: assert_same_rows(preview_merge(target_df, batch_df), expected),
        )
        < 1000
    )


def test_counts_late_out_of_order_and_redelivered_updates(spark):
    late = version(1, "T1", hour=0, delay_hours=5)
    on_time = version(2, "T1", hour=1, delay_hours=1)
    assert_same_rows(
        lateness_by_day(updates(spark, late, late, on_time)),
        [(date(2025, 7, 1), 3, 2, 1, 1, 18_000)],
    )


def test_classifies_each_upload_exactly_once(spark):
    files = [
        ("raw/a", "old"),
        ("raw/a", "é"),
        ("raw/b", "é"),
        ("raw/c", ""),
        ("raw2/d", "é"),
    ]
    classified_df = classify_uploads(
        uploads(
            spark, *(upload(upload_id, *file) for upload_id, file in enumerate(files))
        )
    )
    expected = [
        (3, "replaced", None),
        (2, "current", None),
        (2, "copy", 1),
        (0, "empty", None),
        (2, "outside", None),
    ]
    assert_same_rows(
        classified_df.drop("object_key"),
        [(upload_id, *row) for upload_id, row in enumerate(expected)],
    )


def test_load_reconciliation_counts_records_and_repairs(spark, tmp_path):
    content = csv_text(
        ticket(region=None, created_at="soon"),
        ticket(region=None, resolution_time_hours=None),
    )
    uploads_df = uploads(
        spark, upload(1, "raw/a", content), upload(2, "raw/note", "a\nplain\nnote")
    )
    expected = [("raw/a", 1, 2, 2, 2, 0, 1, 1), ("raw/note", 2, 2, 0, 0, 0, 0, 0)]
    assert_same_rows(reconcile_load(uploads_df, str(tmp_path / "out")), expected)


def test_reconciles_notifications_with_uploads_and_measures_delays(spark):
    uploads_df = uploads(spark, upload(1, "raw/a b"), upload(2, "raw/quiet"))
    original, redelivered = (
        make_message(second, make_s3_notification("raw/a+b"), second)
        for second in (10, 5000)
    )
    messages_df = messages(
        spark,
        original,
        redelivered,
        make_message(1, make_s3_notification("raw/lost"), 901),
    )
    expected = [
        ("raw/a b", 1, 2, 1, "ok"),
        ("raw/quiet", 1, 0, 0, "missed"),
        ("raw/lost", 0, 1, 1, "no_file"),
    ]
    assert_same_rows(reconcile_notifications(uploads_df, messages_df), expected)
    assert_same_rows(
        notification_delays(messages_df), [(date(2025, 7, 1), 2, 1, 455.5, 901.0)]
    )
