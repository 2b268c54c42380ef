"""Tests for snapshot expiration and customer data erasure."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.awkward_tables import LARGE_TABLE_CONF
from tests.builders import (
    csv_text,
    with_failing_row,
    write_files,
    ticket,
    tickets,
    updates,
    values,
    version,
)
from tests.compare import assert_same_rows
from ticketmill import Lake
from ticketmill.plans import erasure, merge, raw_zone
from ticketmill.plans.erasure import erase_customers
from ticketmill.plans.raw_zone import catalog_raw_folder, load_raw_zone
from ticketmill.plans.steps import StepFailed
from ticketmill.session import settings_applied
from ticketmill.sources import object_store, snapshots
from ticketmill.workspace import releasing_stages, stage, stage_result


def list_data_files(table):
    return {
        file.name + file.parent.name for file in Path(table.path).rglob("*.parquet")
    }


def test_clean_keeps_only_files_of_retained_versions(spark, lake):
    table = lake.table(merge.TABLE_NAME)
    table.replace(tickets(spark, ticket("T0")))
    merge.store_by_month(
        lake, tickets(spark, ticket("T1"), ticket("T2", created_at=None))
    )
    merge.merge_updates(lake, updates(spark, version(1, "T3", hour=0)))
    with pytest.raises(SparkRuntimeException):
        table.replace(with_failing_row(table.read()))

    assert table.clean(keep_versions=2) == []
    assert (values(table.read(2)), values(table.read(3))) == (
        ["T1", "T2"],
        ["T1", "T2", "T3"],
    )
    for _ in range(2):
        table.clean()
    assert list(table.versions()) == [3] and table.unused_folders() == []
    active_files = (
        Path(path)
        for path in values(table.read().selectExpr("input_file_name() AS path"), "path")
    )
    assert list_data_files(table) == {
        path.name + path.parent.name for path in active_files
    }
    assert values(lake.catalog.sql("SELECT * FROM processed_tickets_by_month")) == [
        "T1",
        "T2",
        "T3",
    ]
    with pytest.raises(FileNotFoundError, match="expired"):
        table.read(2)
    with pytest.raises(ValueError, match="must be kept"):
        table.clean(0)


def test_clean_reports_but_keeps_folders_not_created_by_current_run(
    spark, lake, monkeypatch
):
    table = lake.table("tickets")
    table.replace(tickets(spark, ticket("T1")))
    (old_path,) = table.locations()
    write_files(table.path, {"data/notes/keep.txt": "keep"})
    monkeypatch.setattr(snapshots, "_own_folders", set())
    table.replace(tickets(spark, ticket("T2")))
    skipped = table.clean()
    assert sorted(skipped) == sorted([old_path, f"{table.path}/data/notes"]) and all(
        Path(path).exists() for path in skipped
    )


def test_keep_versions_expires_old_snapshots_on_commit(spark, lake):
    table = Lake(spark, lake.root, lake.database, keep_versions=2).table("numbers")
    for row_count in range(4):
        table.replace(spark.range(row_count))
    assert (
        list(table.versions()) == [3, 4]
        and len(list(Path(table.path, "data").iterdir())) == 2
    )


def test_stage_result_deletes_intermediates_and_keeps_result_until_scope_exit(spark):
    intermediates = []
    with releasing_stages():
        result = stage_result(
            spark,
            lambda: intermediates.append(stage(spark.range(3)))
            or intermediates[0].rows,
        )
        assert (
            result.count == 3
            and not Path(intermediates[0].folder.removeprefix("file:")).exists()
        )
    assert not Path(result.folder.removeprefix("file:")).exists()


def test_erasure_removes_target_customers_and_preserves_other_records(lake):
    retained_rows = [
        ticket("T1", initial_message='C2 said "é",\nok'),
        ticket("T2", customer_id=None),
        ticket("T3"),
    ]
    target_rows = ticket("gone", customer_id="Cé"), ticket(
        "gone", customer_id="C2", initial_message="two\nlines"
    )
    mixed_csv = csv_text(
        target_rows[0], *retained_rows[:2], target_rows[1], retained_rows[2]
    )
    # narrow.csv deliberately contains invalid UTF-8 and a malformed record.
    files = {
        "raw/_mixed": mixed_csv,
        "raw/packed.csv": gzip.compress(mixed_csv.encode()),
        "raw/narrow.csv": b'CUSTOMER_ID,note\nC22,caf\xe9\n"C2",x\n27" screen\n',
        "raw/untouched.csv": csv_text(*retained_rows, line_end="\n"),
        "raw/note": "C2 called",
        "raw/empty": "",
    }
    write_files(lake.root, files)
    load_raw_zone(lake, with_source=True)
    stat_before = Path(lake.root, "raw/untouched.csv").stat()

    remaining_counts = [
        ("raw/_mixed", 3, 3),
        ("raw/packed.csv", 3, 3),
        ("raw/narrow.csv", 2, 0),
        ("raw/untouched.csv", 3, 3),
    ]
    unsearchable = [("raw/note", False, 0, 0, 0), ("raw/empty", False, 0, 0, 0)]
    for removed_counts in ([2, 2, 1, 0], [0, 0, 0, 0]):
        result = erase_customers(lake, ["C2", "Cé"])
        searched = [
            (key, True, count, *rest)
            for (key, *rest), count in zip(remaining_counts, removed_counts)
        ]
        assert_same_rows(result.files, searched + unsearchable)

    raw_dir = Path(lake.root, "raw")
    assert (raw_dir / "_mixed").read_bytes() == csv_text(*retained_rows).encode()
    assert (
        gzip.decompress((raw_dir / "packed.csv").read_bytes())
        == csv_text(*retained_rows).encode()
    )
    assert (
        raw_dir / "narrow.csv"
    ).read_bytes() == b'CUSTOMER_ID,note\nC22,caf\xe9\r\n27" screen\r\n'
    assert (raw_dir / "untouched.csv").stat().st_mtime_ns == stat_before.st_mtime_ns
    assert values(
        lake.catalog.sql("SELECT DISTINCT ticket_id FROM processed_snapshot")
    ) == ["T1", "T2", "T3"]
    assert result.not_searched == []


def test_interrupted_erasure_completes_on_retry_and_reports_unsearched_paths(
    lake, monkeypatch
):
    write_files(
        lake.root,
        {"raw/a.csv": csv_text(ticket("T1"), ticket("gone", customer_id="C2"))},
    )
    load_raw_zone(lake)
    catalog_raw_folder(lake)
    with monkeypatch.context() as patch, pytest.raises(StepFailed, match="'load'"):
        patch.delattr(erasure, "load_raw_zone")
        erase_customers(lake, ["C2"])
    assert erase_customers(lake, ["C2"]).not_searched == [
        lake.path("parsed", "uploads")
    ]
    assert values(lake.catalog.sql("SELECT * FROM processed_snapshot")) == ["T1"]


def test_erasure_rereads_only_rewritten_files_and_stages_no_records(lake, monkeypatch):
    retained_rows = [ticket(f"T{i}") for i in range(20)]
    write_files(
        lake.root,
        {
            "raw/a": csv_text(*retained_rows, ticket(customer_id="C2")),
            "raw/b": csv_text(*retained_rows),
        },
    )
    listings, read_keys, staged_counts = [], [], []

    def spy_on(module, name, on_result):
        original = getattr(module, name)
        monkeypatch.setattr(
            module, name, lambda *args: on_result(result := original(*args)) or result
        )

    for module in (erasure, raw_zone):
        spy_on(module, "list_objects", listings.append)
    for name in ("read_zone", "read_objects"):
        spy_on(
            erasure,
            name,
            lambda chunks_df: read_keys.extend(values(chunks_df, "object_key")),
        )
    for module in (erasure, object_store):
        spy_on(module, "stage", lambda result: staged_counts.append(result.count))

    assert_same_rows(
        erase_customers(lake, ["C2"]).files,
        [("raw/a", True, 1, 20, 20), ("raw/b", True, 0, 20, 20)],
    )
    assert (len(listings), read_keys.count("raw/b"), max(staged_counts)) == (2, 1, 2)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["few customers", "many customers"]
)
def test_erasure_counts_handle_null_ids_duplicates_and_empty_files(
    spark, lake, settings
):
    target_row = ticket(customer_id="C2")
    null_id_row = ticket(None, customer_id=None)
    # The malformed files are synthetic test data.
    files = {
        "raw/repeats": csv_text(target_row, null_id_row, target_row, null_id_row),
        "raw/emptied": csv_text(target_row),
        "raw/header": csv_text(),
        "raw/narrow": "customer_id,note\n\nC1,x\nC1,x\n,C2",
        "raw/other": "note\nC2\nC2\n",
        "raw/blank": "\n\n",
        "raw/unclosed": '"customer_id\nC2\n',
    }
    write_files(lake.root, files)
    with settings_applied(spark, settings):
        result = erase_customers(lake, ["C2", "C2", "", None])
    searched = [
        ("raw/repeats", 2, 2, 2),
        ("raw/emptied", 1, 0, 0),
        ("raw/header", 0, 0, 0),
        ("raw/narrow", 0, 3, 0),
    ]
    unsearchable = [
        ("raw/other", False, 0, 2, 0),
        ("raw/blank", False, 0, 0, 0),
        ("raw/unclosed", False, 0, 0, 0),
    ]
    assert_same_rows(
        result.files, [(key, True, *counts) for key, *counts in searched] + unsearchable
    )


def test_erasure_counts_concurrent_uploads_and_reports_orphaned_temp_files(
    lake, monkeypatch
):
    one_row_csv = csv_text(ticket())
    two_row_csv = csv_text(ticket(), ticket())
    write_files(
        lake.root,
        {"raw/a": one_row_csv, "checkpoints/erasure_drafts/killed/draft": one_row_csv},
    )
    monkeypatch.setattr(
        erasure,
        "rewrite_objects",
        lambda *_: write_files(lake.root, {"raw/a": two_row_csv, "raw/b": one_row_csv}),
    )
    result = erase_customers(lake, ["C2"])
    assert_same_rows(result.files, [("raw/a", True, 0, 2, 2), ("raw/b", True, 0, 1, 1)])
    assert result.not_searched == [lake.path("checkpoints", "erasure_drafts", "killed")]
