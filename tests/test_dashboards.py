"""Tests for dashboard cube partitioning."""

import re

from tests.builders import ticket, tickets
from tests.compare import assert_same_rows, get_executed_plan
from ticketmill import transform_tickets
from ticketmill.reports import dashboards


def test_cube_derives_partition_count_from_rollup_row_count(spark, monkeypatch):
    monkeypatch.setattr(dashboards, "_ROLLED_ROWS_PER_TASK", 100, raising=False)
    rows = (
        ticket(
            f"T{n}",
            customer_id=f"C{n % 30}",
            region=("eu", "na", "apac", "latam")[n % 4],
        )
        for n in range(120)
    )
    cube_df = dashboards.slicer_cube(transform_tickets(tickets(spark, *rows)))
    assert re.search(
        r"hashpartitioning\(customer_id#\d+, 20\), REPARTITION_BY_NUM",
        get_executed_plan(cube_df),
    )
    totals_df = cube_df.where("rolled_up IN (7, 15)")[
        "rolled_up", "tickets", "customers"
    ]
    assert_same_rows(totals_df, [*[(7, 30, 15)] * 4, (15, 120, 30)])
