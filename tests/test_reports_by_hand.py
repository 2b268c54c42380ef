"""Tests for reports, using small datasets with hand-calculated expected results."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from tests.builders import make_df, ticket, tickets, updates, version
from tests.compare import assert_same_rows, collect_rows
from ticketmill import transform_tickets
from ticketmill.messages import wording
from ticketmill.operators.cleaning import standardize
from ticketmill.operators.desk_clock import with_desk_seconds
from ticketmill.reports import (
    customers,
    queries,
    resolution,
    satisfaction,
    service_levels,
    volume,
)

MARCH = date(2024, 3, 1)
SHIFTS_SCHEMA = "region string, time_zone string, weekday_no int, opens_minute int, closes_minute int"
HOLIDAYS_SCHEMA = "region string, holiday_date date"


def on(
    day_offset: float,
    ticket_id: str | None = "T1",
    hours: float | None = 2.5,
    **overrides,
) -> dict:
    """Build a ticket created `day_offset` days after midnight on Friday, 1 March 2024."""
    created_at = (datetime(2024, 3, 1) + timedelta(days=day_offset)).isoformat()
    return ticket(
        ticket_id, created_at=created_at, resolution_time_hours=hours, **overrides
    )


def processed(spark, *rows):
    return transform_tickets(tickets(spark, *rows))


def test_plan_change_counts_as_post_breach_only_after_sla_deadline(spark):
    pre_breach = on(0, hours=100, sla_plan="standard"), on(0.125, sla_plan="gold")
    post_breach = on(0, hours=100, sla_plan="standard", customer_id="C2"), on(
        2.5, sla_plan="gold", customer_id="C2"
    )
    plans = "trial", "gold", "gold ", " ", None, "trial"
    from_trial = (
        on(day, sla_plan=plan, customer_id="C3") for day, plan in enumerate(plans)
    )
    expected = [
        ("Standard", "Gold", True, 2, 1),
        ("Trial", "Gold", True, 1, 0),
        ("Gold", "Trial", False, 1, 0),
    ]
    plan_changes_df = customers.plan_moves(
        processed(spark, *pre_breach, *post_breach, *from_trial)
    )
    assert_same_rows(plan_changes_df, [(MARCH, *row) for row in expected])


def test_seven_day_follow_up_window_starts_at_resolution_time(spark):
    rows = [
        *[on(0, "back an hour later", hours=240)] * 2,
        on(10 + 1 / 24, status="open"),
        *[on(0, "asked while waiting", hours=240, customer_id="C2")] * 2,
        *(on(day, status="open", customer_id="C2") for day in (5, 17.5)),
        on(0, "reopened", reopened=1, customer_id="C3"),
        on(25, "too recent", customer_id="C4"),
        on(0, "untimed", hours=None, customer_id="C5"),
    ]
    result_df = customers.lasting_resolutions(
        processed(spark, *rows), datetime(2024, 4, 1)
    )
    assert_same_rows(result_df, [("Billing", MARCH, 5, 2, 1, 1 / 3)])


def test_office_hours_exclude_weekends_and_retain_breaches_with_unknown_duration(spark):
    rows = (
        on(0.5, hours=72),
        on(3, hours=96),
        on(0, hours=math.nan),
        ticket(created_at=None, resolution_time_hours=30),
    )
    result_df = service_levels.breaches_in_office_hours(
        processed(spark, *rows, on(0, hours=None))
    )
    assert_same_rows(result_df, [("Gold", 2, 84.0, (8 + 32) / 2, 4, 1, 2)])


def test_desk_hours_use_regional_time_zone_shifts_and_holidays(spark):
    shifts_df = make_df(
        spark,
        [("EU", "Asia/Kolkata", weekday, 0, 600) for weekday in range(1, 8)],
        SHIFTS_SCHEMA,
    )
    holidays_df = make_df(
        spark, [("eu", date(2024, 3, 2)), ("apac", date(2024, 3, 3))], HOLIDAYS_SCHEMA
    )
    df = processed(spark, on(0, hours=72), on(0, hours=72, region="apac"))
    result_df = service_levels.breaches_in_desk_hours(df, shifts_df, holidays_df)
    assert_same_rows(result_df, [("Gold", 1, 72.0, 4.5 + 0 + 10 + 5.5, 2, 0, 1)])


def test_desk_seconds_match_brute_force_count_across_dst_transitions(spark):
    zone = ZoneInfo("Europe/Berlin")
    holiday = date(2024, 4, 1)
    open_times = [
        (7, 60, 300),
        (7, 1380, 1440),
        (1, 0, 120),
        (1, 480, 750),
        (1, 600, 900),
        (2, 0, 1440),
        (2, 60, 90),
    ]
    invalid_shifts = [
        ("eu", zone.key, 3, 600, 500),
        ("eu", "Nowhere/Land", 3, 0, 60),
        ("eu", None, 4, 0, 60),
    ]
    shifts_df = make_df(
        spark,
        [("eu", zone.key, *shift) for shift in open_times * 2] + invalid_shifts,
        SHIFTS_SCHEMA,
    )
    holidays_df = make_df(
        spark, [("EU", holiday), ("EU", holiday), ("eu", None)], HOLIDAYS_SCHEMA
    )

    def is_open(timestamp):
        local = datetime.fromtimestamp(timestamp, zone)
        shifts = (
            shift[1:]
            for shift in open_times
            if shift[0] == local.isoweekday() and local.date() != holiday
        )
        return any(
            opens <= 60 * local.hour + local.minute < closes for opens, closes in shifts
        )

    rng = random.Random(0)
    base_timestamps = (
        int(datetime(2024, month, 22, tzinfo=UTC).timestamp()) for month in (3, 10) * 10
    )
    starts = [timestamp + 60 * rng.randrange(15_000) for timestamp in base_timestamps]
    spans = [("Eu", start, start + 60 * rng.randrange(15_000)) for start in starts]
    expected = [(*span, 60 * sum(map(is_open, range(*span[1:], 60)))) for span in spans]
    result_df = with_desk_seconds(
        make_df(spark, spans, "region string, start long, end long"),
        shifts_df,
        holidays_df,
    )
    assert_same_rows(result_df, expected)


def test_office_and_desk_hours_reports_preserve_breach_counts(spark, small_tables):
    expected = collect_rows(
        queries.sla_breach_by_plan(spark, small_tables)["sla_plan", "breached"]
    )
    for query in (queries.office_hours_breaches, queries.desk_hours_breaches):
        assert_same_rows(query(spark, small_tables)["sla_plan", "breached"], expected)


def test_overall_rolling_and_what_if_breach_rates(spark):
    df = processed(
        spark,
        on(0, hours=30),
        on(27, hours=24),
        on(28, hours=50, status="open"),
        on(28, hours=None),
    )
    assert_same_rows(service_levels.breaches_by_plan(df), [("Gold", 4, 3, 2, 0.5)])
    expected_rolling = [
        (MARCH, 1, 1.0),
        (date(2024, 3, 28), 2, 0.5),
        (date(2024, 3, 29), 3, 1 / 3),
    ]
    assert_same_rows(
        service_levels.rolling_breaches(df)[
            "created_day", "tickets_28d", "breach_rate_28d"
        ],
        expected_rolling,
    )
    expected_what_if = [("Gold", 8, 4, 3, 0.75, 1), ("Gold", 30, 4, 1, 0.25, -1)]
    assert_same_rows(
        service_levels.breaches_under_limits(df, [8, 30]), expected_what_if
    )


def test_open_tickets_are_ranked_and_bucketed_by_age(spark):
    open_tickets = (
        on(day, ticket_id, hours=None)
        for day, ticket_id in [(0, "a"), (0, "b"), (5, "c"), (9, "at limit"), (11, "x")]
    )
    df = standardize(tickets(spark, *open_tickets, on(0, "finished")))
    now = datetime(2024, 3, 11)
    queue_df = service_levels.overdue_queue(df, now)[
        "ticket_id", "hours_over", "queue_rank"
    ]
    assert_same_rows(queue_df, [("a", 216.0, 1), ("b", 216.0, 1), ("c", 96.0, 3)])
    age_buckets_df = volume.open_by_age(df, now)[
        "from_days", "tickets", "mean_age_days"
    ]
    assert_same_rows(age_buckets_df, [(7, 2, 10.0), (1, 2, 3.0)])


def test_risky_patterns_lift_threshold_is_inclusive(spark):
    df = processed(
        spark,
        *[on(0, hours=30, channel="phone")] * 3,
        on(0, channel="phone"),
        on(0),
        on(0),
    )
    result_df = service_levels.risky_patterns(
        df, ["channel", "priority"], most_columns=1
    )
    assert_same_rows(result_df, [("Phone", None, 4, 3, 1.5)])


def test_volume_by_day_month_and_hour(spark):
    df = processed(spark, on(-366), on(-1), on(0), on(0.01, status="open"), on(7))
    expected_daily = [(MARCH, 2, 1), (date(2024, 3, 2), 0, 0)]
    assert_same_rows(
        volume.daily_volume(df, "Eu", MARCH, date(2024, 3, 2)), expected_daily
    )
    expected_monthly = [
        (date(2023, 3, 1), 1, 0, 0, None, 1),
        (date(2024, 2, 1), 1, 0, 0, None, 1),
        (MARCH, 3, 1, 1, 2.0, 4),
    ]
    assert_same_rows(volume.monthly_trend(df).drop("product_area"), expected_monthly)
    expected_heatmap = [(3, 0, 1, 0.2, 1), (4, 0, 1, 0.2, 1), (5, 0, 3, 0.6, 2)]
    assert_same_rows(volume.weekly_heatmap(df).drop("channel"), expected_heatmap)


def test_top_issues_break_ties_by_name(spark):
    df = processed(
        spark,
        on(0, reopened=1),
        on(0),
        *(on(0, issue_type=issue_type) for issue_type in ("b", "a", None)),
    )
    expected = [(1, "Defect", 2, 0.5, 0.5), (2, "A", 1, 0.25, 0.0)]
    assert_same_rows(volume.top_issues(df, 2).drop("region", "product_area"), expected)


def test_backlog_includes_tickets_already_open_at_start_date(spark):
    df = processed(
        spark,
        on(-5, hours=None),
        on(-5, hours=1),
        on(-1, hours=30),
        on(0.5, hours=12),
        on(0, hours=-1),
    )
    expected = [("Low", MARCH, 1, 1, 2), ("Low", date(2024, 3, 2), 0, 1, 1)]
    assert_same_rows(volume.backlog(df, MARCH, date(2024, 3, 2)), expected)


def test_spike_must_exceed_three_standard_deviations(spark):
    days_by_area = {"on it": [0, 1, 1, 1] + [2] * 5, "beyond": [0, 1, 1, 1] + [2] * 6}
    df = processed(
        spark,
        *(
            on(day, product_area=area)
            for area in days_by_area
            for day in days_by_area[area]
        ),
    )
    result_df = volume.detect_spikes(df, MARCH, date(2024, 3, 9), baseline_days=2)
    assert_same_rows(result_df, [("Beyond", date(2024, 3, 3), 6, 2.0, 1.0)])


def test_open_tickets_are_excluded_from_percentiles_and_censored_in_survival_curve(
    spark,
):
    df = tickets(
        spark, *(on(0, hours=hours) for hours in (1, 2, 2, 12)), on(0.75, hours=None)
    )
    assert_same_rows(
        resolution.exact_percentiles(transform_tickets(df)),
        [("Gold", "Low", 4, 4.25, 2.0, 9.0, 11.7)],
    )
    survival_df = resolution.estimate_survival(
        standardize(df), datetime(2024, 3, 2), [4, 8, 24]
    )
    assert_same_rows(
        survival_df.drop("priority"), [(4, 2, 0.4), (8, 1, 0.4), (24, 0, 0.0)]
    )


def test_time_in_status_starts_at_first_consecutive_version(spark):
    status_history = [
        (0, "open"),
        (1, "OPEN"),
        (3, "resolved"),
        (4, None),
        (5, "open"),
        (12, "resolved"),
    ]
    updates_df = updates(
        spark,
        *(version(hour, "T1", hour, status=status) for hour, status in status_history),
    )
    expected = [
        ("Open", "Resolved", 2, 1, 5.0, 7.0),
        ("Resolved", "Open", 1, 1, 2.0, 2.0),
    ]
    assert_same_rows(resolution.summarize_status_transitions(updates_df), expected)


def test_satisfaction_metrics(spark):
    rated = (
        on(0, hours=1, csat_score=5),
        on(0, hours=2, csat_score=3),
        on(0, hours=3, csat_score=1, reopened=1),
    )
    df = processed(
        spark, *rated, on(0, csat_score=None, customer_sentiment="very_negative")
    )
    assert_same_rows(satisfaction.mean_sentiment(df), [("Billing", 4, 0.0, -0.5)])
    expected_buckets = [
        ("Promoter", 2, 1, 0.5),
        ("Neutral", 1, 0, 0.25),
        ("Detractor", 1, 0, 0.25),
    ]
    assert_same_rows(
        satisfaction.buckets_by_speed(df).drop("resolution_speed"), expected_buckets
    )
    assert_same_rows(
        satisfaction.rating_correlations(df),
        [("Individual", 3, 0.0, -1.0, -math.sqrt(3) / 2)],
    )


def test_customer_metrics(spark):
    c1_tickets = (
        on(0, "a", hours=48),
        on(1, "b", hours=24),
        on(2, "c", csat_score=1),
        on(40, "d", sla_plan="platinum"),
    )
    df = processed(
        spark, *c1_tickets, on(3, "e", customer_id="C2"), on(3, "f", customer_id=None)
    )
    scorecard_df = customers.scorecard(df)[
        "customer_id", "tickets", "breached", "mean_csat", "latest_plan"
    ]
    assert_same_rows(
        scorecard_df, [("C1", 4, 1, 3.25, "Platinum"), ("C2", 1, 0, 4.0, "Gold")]
    )
    assert_same_rows(
        customers.mark_repeat_contacts(df)["ticket_id", "prior_7d"],
        zip("abcde", [0, 1, 2, 0, 0]),
    )
    assert_same_rows(
        customers.cohorts(df), [(MARCH, 0, 2, 4, 2, 1.0), (MARCH, 1, 1, 1, 2, 0.5)]
    )
    expected_peaks = [
        ("C1", 4, 2, datetime(2024, 3, 2)),
        ("C2", 1, 1, datetime(2024, 3, 4)),
    ]
    assert_same_rows(customers.peak_open_tickets(df), expected_peaks)


def test_keywords_and_canned_replies(spark):
    df = tickets(
        spark,
        ticket(
            initial_message="Crash, crash here",
            agent_first_reply="Back in 4 hours",
            csat_score=2,
            reopened=1,
        ),
        ticket(
            initial_message="here",
            agent_first_reply="back  in 48 HOURS ",
            csat_score=None,
            issue_type="how_to",
        ),
    )
    expected_keywords = [
        ("Defect", 1, "crash", 1, math.log(2)),
        ("How_to", 1, "here", 1, 0.0),
    ]
    assert_same_rows(wording.extract_keywords(standardize(df), 1), expected_keywords)
    assert_same_rows(
        wording.find_canned_replies(df), [("back in # hours", 2, 1, 2.0, 0.5)]
    )
