"""Tests that compare approximate aggregations and samples with exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import ticket, tickets, values
from tests.compare import assert_same_rows, collect_rows
from ticketmill import transform_tickets
from ticketmill.reports import queries
from ticketmill.reports.customers import find_heavy_hitters
from ticketmill.reports.sampling import sample_resolved
from ticketmill.sources.tables import read_processed


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_is_within_five_percent(spark, tables):
    df = read_processed(spark, tables).select(
        F.trunc("created_at", "month").alias("month"), "region", "customer_id"
    )
    customers = defaultdict(list)
    for month, region, customer in collect_rows(df.dropna()):
        for group in ((month, region), (month, None), (None, region), (None, None)):
            customers[group].append(customer)

    estimates = collect_rows(queries.approx_distinct_customers(spark, tables))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group, len(ids)) for group, ids in customers.items()],
    )
    for month, region, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(customers[month, region])), rel=0.05, abs=2
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    hours = defaultdict(list)
    for area, value in collect_rows(
        read_processed(spark, tables).select("product_area", "resolution_time_hours")
    ):
        if 0 < value < float("inf"):
            hours[False, area].append(value)
            hours[True, None].append(value)

    actual = collect_rows(queries.approx_resolution_percentiles(spark, tables))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*group, len(durations)) for group, durations in hours.items()],
    )
    for is_total, area, count, *estimates in actual:
        durations = hours[is_total, area]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations
            assert (
                sum(value < estimate for value in durations)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in durations)
                >= (quantile - 0.005) * count - 1
            )


def test_finds_heavy_hitter_in_long_tail(spark):
    row_id = F.col("id")
    customer = (
        F.when(row_id % 200 == 0, "just heavy")
        .when(row_id % 250 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    actual = find_heavy_hitters(
        spark.range(200_000, numPartitions=16).select(customer.alias("customer_id"))
    )
    assert_same_rows(actual, [("just heavy", 1000, 200_000)])


def test_review_sample_has_up_to_twenty_tickets_per_stratum(spark, tables):
    resolved = read_processed(spark, tables).where(
        "status = 'Resolved' AND ticket_id IS NOT NULL"
    )
    candidates = set(collect_rows(resolved.select("channel", "priority", "ticket_id")))
    sizes = Counter(row[:2] for row in candidates)

    sample = collect_rows(queries.review_sample(spark, tables))
    assert len(set(sample)) == len(sample) and {row[:3] for row in sample} <= candidates
    expected = [
        (*stratum, size, size / min(size, 20))
        for stratum, size in sizes.items()
        for _ in range(min(size, 20))
    ]
    assert_same_rows([(*row[:2], *row[3:]) for row in sample], expected)


def test_sample_is_uniform_and_ignores_row_order_and_duplicates(spark):
    rows = [ticket(f"T{number:04}") for number in range(2000)]
    sample = sample_resolved(transform_tickets(tickets(spark, *rows)), size=400)
    assert_same_rows(
        sample,
        sample_resolved(
            transform_tickets(tickets(spark, *rows[::-1], *rows[:500])), size=400
        ),
    )
    quartile_counts = Counter(int(ticket_id[1:]) // 500 for ticket_id in values(sample))
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))
