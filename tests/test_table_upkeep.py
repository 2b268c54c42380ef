"""Tests for table maintenance: merges, history tracking, compaction and star schema export."""

from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import (
    START,
    with_failing_row,
    ticket,
    tickets,
    updates,
    values,
    version,
)
from tests.compare import assert_same_rows, collect_rows
from ticketmill import transform_tickets
from ticketmill.plans import merge
from ticketmill.plans.compaction import append_arrivals, compact
from ticketmill.plans.history import update_history
from ticketmill.plans.star import StarSchema, export_star
from ticketmill.plans.steps import CheckFailed
from ticketmill.sources import paths

JANUARY, FEBRUARY, MARCH = (f"2024-0{month}-15T12:00:00" for month in (1, 2, 3))


def stored(lake, *columns):
    return lake.table(merge.TABLE_NAME).read().select(*columns)


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Run a job and interrupt it after its last write succeeds, before the commit."""
    create_text = paths.create_text

    def run(table, job):
        def fail_on_table_commit(spark, path, text):
            if path.startswith(f"{table.path}/"):
                raise InterruptedError
            create_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(paths, "create_text", fail_on_table_commit)
            job()

    return run


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_is_order_independent_and_idempotent(spark, lake, order):
    batches = [
        [version(9, "T1", hour=1), version(2, "T3", hour=1), version(3, None, hour=1)],
        [
            version(4, "T1", hour=2, status=None),
            version(5, "T3", hour=1, status="open"),
            version(6, None, hour=1),
        ],
    ]
    merge.store_by_month(
        lake,
        tickets(
            spark, ticket("T1"), ticket("T1"), ticket("T2"), ticket("T2"), ticket(None)
        ),
    )
    for batch_index in order:
        merge.merge_updates(lake, updates(spark, *batches[batch_index]))
    unchanged_rows = [(ticket_id, None, "Resolved") for ticket_id in ("T2", "T2", None)]
    assert_same_rows(
        stored(lake, "ticket_id", "update_id", "status"),
        [("T1", 4, None), ("T3", 5, "Open"), *unchanged_rows],
    )
    assert values(lake.table(merge.TABLE_NAME, "quarantine").read(), "update_id") == [
        3,
        6,
    ]


def test_merge_rewrites_only_affected_partitions(spark, lake):
    merge.store_by_month(
        lake,
        tickets(
            spark, ticket("T1", created_at=JANUARY), ticket("T2", created_at=FEBRUARY)
        ),
    )
    files_before = dict(
        collect_rows(stored(lake, merge.MONTH_COLUMN, F.input_file_name()))
    )
    changes = merge.merge_updates(
        lake, updates(spark, version(1, "T2", hour=0, created_at=MARCH))
    )
    files_after = dict(
        collect_rows(stored(lake, merge.MONTH_COLUMN, F.input_file_name()))
    )

    assert_same_rows(
        changes,
        [
            ("2024-01", 1, 0, 0, False),
            ("2024-02", 1, 1, 0, True),
            ("2024-03", 0, 0, 1, True),
        ],
    )
    assert sorted(files_after) == ["2024-01", "2024-03"]
    assert files_after["2024-01"] == files_before["2024-01"]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, lake, stopped_before_commit
):
    merge.store_by_month(lake, tickets(spark, ticket("T1")))
    batch = updates(spark, version(1, "T1", hour=0, status="open"))
    stopped_before_commit(
        lake.table(merge.TABLE_NAME), lambda: merge.merge_updates(lake, batch)
    )
    assert_same_rows(stored(lake, "status"), [("Resolved",)])
    merge.merge_updates(lake, batch)
    assert_same_rows(stored(lake, "status"), [("Open",)])


def test_late_arriving_update_splits_validity_interval(
    spark, lake, stopped_before_commit
):
    initial_versions = [
        version(1, "T1", hour=0, status="open"),
        version(2, "T1", hour=4, status="OPEN"),
        version(3, "T2", hour=0),
    ]
    assert update_history(lake, updates(spark, *initial_versions)).count() == 2

    late_batch = updates(spark, version(4, "T1", hour=2, delay_hours=50, status=None))
    stopped_before_commit(
        lake.table("ticket_history"), lambda: update_history(lake, late_batch)
    )
    history = update_history(lake, late_batch).select(
        "ticket_id", "version_no", "status", "valid_from", "valid_to"
    )
    timestamps = [
        START.replace(tzinfo=None) + timedelta(hours=hour) for hour in range(5)
    ]
    expected = [
        ("T1", 1, "Open", timestamps[0], timestamps[2]),
        ("T1", 2, None, timestamps[2], timestamps[4]),
        ("T1", 3, "Open", timestamps[4], None),
        ("T2", 1, "Resolved", timestamps[0], None),
    ]
    assert_same_rows(history, expected)


@pytest.fixture
def arrivals(spark, lake):
    table = lake.table("arrivals")
    for start_id in (0, 60):
        timestamps = (
            None if n % 10 == 0 else f"2024-01-{n % 28 + 1:02}T00:00:00"
            for n in range(60)
        )
        batch = (
            version(n, f"T{n}", hour=n * 3, created_at=ts)
            for n, ts in enumerate(timestamps, start_id)
        )
        append_arrivals(table, updates(spark, *batch))
    return table


def test_compaction_preserves_rows_in_fewer_range_partitioned_files(arrivals):
    before = arrivals.read()
    after = compact(arrivals)
    assert 1 < len(after.inputFiles()) < len(before.inputFiles())
    ranges = (
        after.groupBy("_metadata.file_path")
        .agg(F.min("created_at"), F.max("created_at"))
        .drop("file_path")
    )
    assert all(
        end <= start
        for (_, end), (start, _) in pairwise(sorted(collect_rows(ranges.dropna())))
    )
    assert_same_rows(after, before)
    assert_same_rows(compact(arrivals), before)


def test_interrupted_writes_do_not_lose_or_duplicate_rows(
    spark, arrivals, stopped_before_commit
):
    before = arrivals.read()
    stopped_before_commit(arrivals, lambda: compact(arrivals))
    with pytest.raises(SparkRuntimeException):
        arrivals.append(with_failing_row(before))
    assert_same_rows(arrivals.read(), before)


def test_dimension_keys_distinguish_null_positions_and_are_validated(spark, tmp_path):
    rows = [
        ticket(priority=None, status="x"),
        ticket(priority="x", status=None),
        ticket(),
        ticket(),
    ]
    processed = transform_tickets(tickets(spark, *rows))
    star = export_star(processed, str(tmp_path))
    assert {name: df.count() for name, df in star.dimensions.items()} == {
        "account": 1,
        "topic": 1,
        "handling": 3,
    }
    assert_same_rows(star.joined().select(*processed.columns), processed)

    topic_dim = star.dimensions["topic"]
    for invalid_dim in (topic_dim.limit(0), topic_dim.union(topic_dim)):
        with pytest.raises(CheckFailed, match="topic_key"):
            StarSchema(
                star.facts, star.dimensions | {"topic": invalid_dim}
            ).check_keys()
