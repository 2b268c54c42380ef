"""Tests for the streaming jobs. Each call restarts the job from its checkpoint."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    csv_text,
    make_df,
    make_message,
    make_s3_notification,
    write_files,
    ticket,
    tickets,
    upload,
    values,
    version,
)
from tests.compare import assert_same_rows, count_scanned_rows
from ticketmill import transform_tickets
from ticketmill.models.message_labels import IssueTypeModel
from ticketmill.models.outcomes import BreachRiskModel
from ticketmill.operators.cleaning import standardize
from ticketmill.plans.publish import publish
from ticketmill.plans.raw_zone import load_raw_zone
from ticketmill.schema import (
    MESSAGE_SCHEMA,
    TICKET_SCHEMA,
    UPDATE_SCHEMA,
    UPLOAD_SCHEMA,
)
from ticketmill.session import settings_applied
from ticketmill.sources import snapshots
from ticketmill.streaming.inbox import Inbox
from ticketmill.streaming.ingest import (
    append_uploads,
    ingest_raw_zone,
    refresh_on_uploads,
)
from ticketmill.streaming.notifications import track_load_requests, track_missed_uploads
from ticketmill.streaming.tickets import (
    track_breach_alerts,
    track_episodes,
    track_hourly_kpis,
    track_queues,
)
from ticketmill.streaming.triage import track_triage
from ticketmill.workspace import get_shared_folder, stage


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes rows to the inbox for their schema and returns its streaming DataFrame."""

    def deliver_rows(schema, *rows):
        inbox = Inbox(spark, str(tmp_path / f"inbox-{schema.names[0]}"), schema)
        if rows:
            inbox.deliver(make_df(spark, rows, schema))
        return inbox.stream()

    return deliver_rows


def make_tickets_csv(*ticket_ids):
    return csv_text(*map(ticket, ticket_ids))


def delete_last_commit(lake, name):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(lake.path("checkpoints", name, "commits"))
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def test_each_upload_is_appended_exactly_once(lake, arrive):
    first_batch = [
        upload(1, "raw/a", make_tickets_csv("T1")),
        upload(2, "raw/note", "hello"),
        upload(3, "raw2/b", make_tickets_csv("T9")),
    ]
    files_before = append_uploads(
        lake, arrive(UPLOAD_SCHEMA, *first_batch)
    ).processed.inputFiles()
    append_uploads(
        lake, arrive(UPLOAD_SCHEMA, upload(4, "raw/a", make_tickets_csv("T1", "T2")))
    )
    delete_last_commit(lake, "appended")

    result = append_uploads(lake, arrive(UPLOAD_SCHEMA))
    assert_same_rows(
        result.processed.select("upload_id", "ticket_id"),
        [(1, "T1"), (4, "T1"), (4, "T2")],
    )
    assert set(files_before) < set(result.processed.inputFiles())
    assert values(result.rejected, "object_key") == ["raw/note"]

    write_files(
        lake.root,
        {"processed/appended/part-unfinished.parquet": "deliberately half written"},
    )
    append_uploads(
        lake, arrive(UPLOAD_SCHEMA, upload(5, "raw/c", make_tickets_csv("T3")))
    )
    assert values(lake.catalog.sql("SELECT * FROM processed_appended")) == [
        "T1",
        "T1",
        "T2",
        "T3",
    ]


def test_snapshot_contains_latest_upload_per_key(lake, arrive):
    first_batch = [
        upload(i, f"raw/{i}", make_tickets_csv(f"T{i}"), second=10) for i in (1, 2, 3)
    ]
    assert values(
        refresh_on_uploads(lake, arrive(UPLOAD_SCHEMA, *first_batch)).processed
    ) == ["T1", "T2", "T3"]
    second_batch = [
        upload(4, "raw/1", make_tickets_csv("newer"), second=10),
        upload(5, "raw/2", make_tickets_csv("older"), second=5),
        upload(6, "raw/3", "no header", second=20),
    ]
    result = refresh_on_uploads(lake, arrive(UPLOAD_SCHEMA, *second_batch))
    assert values(lake.catalog.sql("SELECT * FROM processed_tickets")) == [
        "T2",
        "newer",
    ]
    assert values(result.rejected, "upload_id") == [6]


def test_only_raw_uploads_trigger_refresh(lake, arrive):
    refresh_on_uploads(
        lake, arrive(UPLOAD_SCHEMA, upload(1, "raw/a", make_tickets_csv("T1")))
    )
    head_before = lake.table("tickets").head()
    refresh_on_uploads(lake, arrive(UPLOAD_SCHEMA))
    refresh_on_uploads(
        lake, arrive(UPLOAD_SCHEMA, upload(2, "processed/a", make_tickets_csv("T2")))
    )
    assert lake.table("tickets").head() == head_before


def test_refresh_without_new_raw_uploads_preserves_table_from_another_job(
    spark, lake, arrive
):
    exported_df = transform_tickets(tickets(spark, ticket("exported")))
    publish(lake, "tickets", exported_df)
    result = refresh_on_uploads(
        lake, arrive(UPLOAD_SCHEMA, upload(1, "results/x.csv", make_tickets_csv("T1")))
    )
    assert (
        values(result.processed)
        == values(ingest_raw_zone(lake).processed)
        == ["exported"]
    )

    refresh_on_uploads(
        lake, arrive(UPLOAD_SCHEMA, upload(2, "raw/a", make_tickets_csv("T2")))
    )
    publish(lake, "tickets", exported_df)
    assert values(refresh_on_uploads(lake, arrive(UPLOAD_SCHEMA)).processed) == [
        "exported"
    ]


def test_refresh_detects_renamed_deleted_and_backdated_files(lake):
    raw_dir = Path(lake.root, "raw")
    write_files(
        raw_dir,
        {
            "a.csv": make_tickets_csv("T1"),
            "b.csv": make_tickets_csv("T2"),
            "c.csv": make_tickets_csv("T3"),
        },
    )
    ingest_raw_zone(lake)
    (raw_dir / "a.csv").rename(raw_dir / "renamed.csv")
    (raw_dir / "c.csv").unlink()
    write_files(raw_dir, {"b.csv": make_tickets_csv("T4")})
    os.utime(raw_dir / "b.csv", (1e9, 1e9))
    refreshed_df = ingest_raw_zone(lake).processed
    assert values(refreshed_df) == ["T1", "T4"]
    assert_same_rows(refreshed_df, load_raw_zone(lake).processed)


def test_file_is_appended_once_after_crash_before_checkpoint(lake, monkeypatch):
    write_files(lake.root, {"raw/a.csv": make_tickets_csv("T1")})
    original_append = snapshots.SnapshotTable.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            snapshots.SnapshotTable,
            "append",
            lambda table, df: original_append(table, df) or 1 / 0,
        )
        ingest_raw_zone(lake, "append")
    assert values(ingest_raw_zone(lake, "append").processed) == ["T1"]


@pytest.mark.parametrize(
    ("mode", "expected"), [("refresh", ["T22", "T3"]), ("append", ["T1", "T22", "T3"])]
)
def test_raw_zone_ingestion_detects_new_and_modified_files(lake, mode, expected):
    write_files(lake.root, {"raw/a.csv": make_tickets_csv("T1")})
    ingest_raw_zone(lake, mode)
    write_files(
        lake.root,
        {"raw/a.csv": make_tickets_csv("T22"), "raw/sub/_b": make_tickets_csv("T3")},
    )
    for _ in range(2):
        assert values(ingest_raw_zone(lake, mode).processed) == expected


def test_hourly_kpis_include_late_arriving_tickets(lake, arrive):
    track_hourly_kpis(
        lake,
        arrive(
            TICKET_SCHEMA,
            ticket(),
            ticket(created_at="2052-01-01T00:59:59", sla_plan=None),
        ),
    )
    track_hourly_kpis(
        lake, arrive(TICKET_SCHEMA, ticket(status="open", resolution_time_hours=25))
    )
    delete_last_commit(lake, "hourly_kpis")
    counts_df = track_hourly_kpis(
        lake, arrive(TICKET_SCHEMA, ticket(created_at="never"))
    )
    assert_same_rows(
        counts_df,
        [
            (datetime(2024, 3, 1, 10), "Gold", 2, 1, 1),
            (datetime(2052, 1, 1), None, 1, 1, 0),
        ],
    )


@pytest.mark.parametrize("more", [0, 1])
def test_restart_publishes_uncommitted_batch(lake, arrive, monkeypatch, more):
    track_hourly_kpis(lake, arrive(TICKET_SCHEMA, ticket()))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(snapshots.SnapshotTable, "_commit")
        track_hourly_kpis(lake, arrive(TICKET_SCHEMA, ticket()))
    assert values(lake.table("hourly_kpis").read(), "tickets") == [1]
    assert values(
        track_hourly_kpis(lake, arrive(TICKET_SCHEMA, *[ticket()] * more)), "tickets"
    ) == [2 + more]


def test_batches_write_only_changed_rows_until_compaction(
    spark, lake, arrive, monkeypatch
):
    monkeypatch.setattr(snapshots, "MOST_CHANGE_SETS", 1)
    row_counts = []
    for plans in (["gold", "trial", None], [None], ["gold"]):
        counts_df = track_hourly_kpis(
            lake, arrive(TICKET_SCHEMA, *(ticket(sla_plan=plan) for plan in plans))
        )
        assert counts_df.count() == 3
        row_counts.append(
            [
                spark.read.parquet(folder).count()
                for folder in lake.table("hourly_kpis").locations()
            ]
        )
    assert row_counts == [[3], [3, 1], [3]]
    assert_same_rows(
        counts_df.select("sla_plan", "tickets"), [("Gold", 2), ("Trial", 1), (None, 2)]
    )


def test_each_backlog_batch_is_committed_separately(spark, lake, tmp_path):
    folder = str(tmp_path / "backlog")
    table = lake.table("hourly_kpis")
    tickets(spark, *[ticket()] * 10).coalesce(1).write.option(
        "maxRecordsPerFile", 1
    ).parquet(folder)
    track_hourly_kpis(
        lake,
        spark.readStream.schema(TICKET_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(folder),
    )
    assert [
        values(table.read(version_id), "tickets") for version_id in table.versions()
    ] == [[n] for n in range(1, 11)]


def test_single_row_batch_avoids_full_state_scan_and_cleans_up_staging(
    spark, lake, arrive
):
    track_queues(
        lake,
        arrive(UPDATE_SCHEMA, *(version(i, f"T{i}", hour=0) for i in range(20_000))),
    )
    workspace = Path(get_shared_folder(spark).removeprefix("file:"), "ticketmill")
    staged_before = set(workspace.glob("stage-*"))
    counts_df = track_queues(
        lake, arrive(UPDATE_SCHEMA, version(-1, "T7", hour=1, status="open"))
    )
    assert_same_rows(
        counts_df["status", "tickets"], [("Resolved", 19_999), ("Open", 1)]
    )
    assert set(workspace.glob("stage-*")) == staged_before

    staged_key = stage(make_df(spark, [("T7",)], "ticket_id string"))
    lookup_df = lake.table("queue_counts_groups", "checkpoints").read_keys(staged_key)
    assert count_scanned_rows(lookup_df) < 20_000 / 10 and values(lookup_df) == ["T7"]


@pytest.mark.parametrize("retained_batches", ["100", "2"])
def test_crash_between_summary_commits_does_not_double_count_updates(
    lake, arrive, monkeypatch, retained_batches
):
    track_queues(lake, arrive(UPDATE_SCHEMA, version(1, "T1", hour=0, status="open")))
    with settings_applied(
        lake.spark, {"spark.sql.streaming.minBatchesToRetain": retained_batches}
    ):
        for hour, commit_method in enumerate(["replace", "supersede"], 2):
            with monkeypatch.context() as patch, pytest.raises(AttributeError):
                patch.delattr(snapshots.SnapshotTable, commit_method)
                track_queues(lake, arrive(UPDATE_SCHEMA, version(hour, "T1", hour)))
        counts_df = track_queues(lake, arrive(UPDATE_SCHEMA, version(4, "T2", hour=1)))
    assert_same_rows(counts_df["status", "tickets"], [("Resolved", 2)])


def test_empty_input_produces_empty_table(lake, arrive):
    assert track_queues(lake, arrive(UPDATE_SCHEMA)).isEmpty()


def test_running_job_updates_table_after_each_batch(spark, lake, arrive):
    table = lake.table("hourly_kpis")

    def wait_for_count(expected_count):
        deadline = time.monotonic() + 120
        while not (
            table.exists() and values(table.read(), "tickets") == [expected_count]
        ):
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            track_hourly_kpis, lake, arrive(TICKET_SCHEMA, ticket()), every="1 second"
        )
        try:
            wait_for_count(1)
            arrive(TICKET_SCHEMA, ticket())
            wait_for_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    job.result()


def test_queue_counts_ignore_stale_and_duplicate_updates(lake, arrive):
    latest_update = version(2, "T1", hour=2, status=None, reopened=1)
    track_queues(lake, arrive(UPDATE_SCHEMA, version(1, "T1", hour=0, status="open")))
    track_queues(lake, arrive(UPDATE_SCHEMA, latest_update, version(3, None, hour=0)))
    counts_df = track_queues(
        lake, arrive(UPDATE_SCHEMA, latest_update, version(4, "T1", hour=1))
    )
    assert_same_rows(counts_df, [(None, "Low", 1, 1)])


def test_breach_alerts_are_corrected_but_never_retracted(lake, arrive):
    breaches = [
        version(1, "T1", hour=5, resolution_time_hours=30),
        version(2, "T2", hour=5, resolution_time_hours=30),
    ]
    track_breach_alerts(
        lake,
        arrive(
            UPDATE_SCHEMA, *breaches, version(3, "T3", hour=5, resolution_time_hours=24)
        ),
    )
    late_update = version(
        4, "T1", hour=1, created_at="2025-06-30T00:00:00", resolution_time_hours=None
    )
    alerts_df = track_breach_alerts(
        lake, arrive(UPDATE_SCHEMA, late_update, version(5, "T2", hour=6))
    )
    expected = [("T1", 4, 25.0, True), ("T2", 2, 30.0, False)]
    assert_same_rows(
        alerts_df.select("ticket_id", "update_id", "elapsed_hours", "still_open"),
        expected,
    )


def test_late_arriving_ticket_merges_two_episodes(lake, arrive):
    timestamps = ["2024-03-01T12:00:00", "2024-03-03T12:00:00", "2024-03-04T12:00:01"]
    first_batch = [
        *(ticket(created_at=timestamp) for timestamp in timestamps),
        ticket(customer_id="C2"),
    ]
    assert track_episodes(lake, arrive(TICKET_SCHEMA, *first_batch)).count() == 4
    episodes_df = track_episodes(
        lake,
        arrive(TICKET_SCHEMA, ticket(created_at="2024-03-02T12:00:00", reopened=1)),
    )
    assert_same_rows(
        episodes_df.select("customer_id", "tickets", "reopened"),
        [("C1", 3, 1), ("C1", 1, 0), ("C2", 1, 0)],
    )


def test_load_requests_deduplicate_redelivered_notifications(spark, lake, arrive):
    track_load_requests(
        lake,
        arrive(
            MESSAGE_SCHEMA,
            make_message(1, make_s3_notification("raw/a", "other/b")),
            make_message(2, "ping"),
        ),
    )
    seconds_per_year = 365 * 24 * 3600
    second_batch = [
        make_message(3, make_s3_notification("raw/a"), seconds_per_year),
        make_message(4, make_s3_notification("raw/a", sequencer="B")),
    ]
    requests_df = track_load_requests(lake, arrive(MESSAGE_SCHEMA, *second_batch))
    assert_same_rows(
        requests_df,
        [
            ("raw/a", "A", datetime(2025, 7, 1), 2),
            ("raw/a", "B", datetime(2025, 7, 1), 1),
        ],
    )
    assert values(
        spark.read.parquet(lake.path("quarantine", "load_requests")), "payload"
    ) == ["ping"]


def test_notification_matches_uploads_from_previous_15_minutes(lake, arrive):
    uploads = [
        upload(1, "raw/a b", second=100),
        upload(2, "raw/a b", second=200),
        upload(3, "raw/c", second=300),
    ]
    early_message = make_message(
        1, make_s3_notification("raw/a+b", "raw/c"), second=100
    )
    track_missed_uploads(
        lake, arrive(UPLOAD_SCHEMA, *uploads), arrive(MESSAGE_SCHEMA, early_message)
    )
    later_messages = (
        make_message(second, make_s3_notification("raw/a+b"), second)
        for second in (1000, 1001, 1101)
    )
    last_upload = upload(4, "raw/d", second=2000)
    result_df = track_missed_uploads(
        lake,
        arrive(UPLOAD_SCHEMA, last_upload),
        arrive(MESSAGE_SCHEMA, *later_messages),
    )
    expected = [(1, 2, False), (2, 2, False), (3, 0, True), (4, 0, True)]
    assert_same_rows(result_df.select("upload_id", "notifications", "missed"), expected)


def test_batch_recomputes_matches_only_for_affected_keys_and_days(spark, lake, arrive):
    june_upload = upload(1, "raw/a", second=-60)
    august_upload = upload(2, "raw/a", second=40 * 24 * 3600)
    other_key_upload = upload(3, "raw/b", second=-60)
    track_missed_uploads(
        lake,
        arrive(UPLOAD_SCHEMA, june_upload, august_upload, other_key_upload),
        arrive(MESSAGE_SCHEMA),
    )
    july_message = make_message(1, make_s3_notification("raw/a"), second=60)
    result_df = track_missed_uploads(
        lake, arrive(UPLOAD_SCHEMA), arrive(MESSAGE_SCHEMA, july_message)
    )
    assert_same_rows(
        result_df.select("upload_id", "missed"), [(1, False), (2, True), (3, True)]
    )
    assert values(
        spark.read.parquet(lake.table("upload_notifications").locations()[-1]),
        "upload_id",
    ) == [1]


def test_triage_uses_earliest_version_of_new_ticket(spark, lake, arrive):
    history_df = standardize(
        tickets(
            spark,
            ticket("old", initial_message="crash"),
            ticket(None, issue_type="how_to"),
        )
    )
    model_paths = lake.path("models", "issue_type"), lake.path("models", "breach_risk")
    IssueTypeModel.fit(history_df).save(model_paths[0])
    BreachRiskModel.untrained().save(model_paths[1])
    null_message_update = version(
        3, "T2", hour=0, initial_message=None, sla_plan="trial"
    )
    first_batch = (
        version(1, "T1", hour=5),
        version(2, "old", hour=0),
        null_message_update,
        version(4, None, hour=0),
    )
    track_triage(lake, arrive(UPDATE_SCHEMA, *first_batch), history_df, *model_paths)
    late_update = version(
        5, "T1", hour=1, initial_message="A crash!", issue_type=None, created_at="never"
    )
    triaged_df = track_triage(
        lake,
        arrive(UPDATE_SCHEMA, late_update, null_message_update),
        history_df,
        *model_paths,
    )
    assert_same_rows(
        triaged_df,
        [
            ("T1", 5, "Gold", None, "Defect", 0.5),
            ("T2", 3, "Trial", "Defect", None, None),
        ],
    )
