"""Tests for batch loads: export ETL, raw zone, notification-driven and strict mode."""

import gzip
import math

import pytest

from tests.builders import (
    csv_text,
    make_message,
    messages,
    make_s3_notification,
    write_files,
    ticket,
    tickets,
    values,
)
from tests.compare import assert_same_rows
from ticketmill import CORRECTED
from ticketmill.plans import validation
from ticketmill.plans.etl import run_etl
from ticketmill.plans.raw_zone import (
    catalog_raw_folder,
    load_raw_zone,
    publish_notified,
)
from ticketmill.plans.steps import CheckFailed, StepFailed
from ticketmill.schema import TICKET_COLUMNS, MissingColumnsError
from ticketmill.sources.csv_files import read_export

COLUMNS_WITHOUT_REGION = [name for name in TICKET_COLUMNS if name != "region"]


def test_etl_overwrites_unpartitioned_output(spark, export, tmp_path):
    target = tmp_path / "out"
    second_export = export(ticket("T2"), ticket("T2"), ticket(None))
    run_etl(spark, export(ticket("T1")), str(target))
    assert values(run_etl(spark, second_export, str(target))) == ["T2", "T2", None]
    assert values(run_etl(spark, second_export, str(target))) == ["T2", "T2", None]
    assert all(path.is_file() for path in target.iterdir())


def test_etl_rules_and_source_format_are_configurable(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in/a.csv": csv_text(
                ticket(customer_sentiment="very_positive", csat_score=None)
            )
        },
    )
    row = run_etl(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), CORRECTED, "csv"
    ).first()
    assert (row.sentiment_score, row.csat_bucket) == (2, None)


def test_large_multiline_csv_is_parsed_correctly_across_partitions(spark, tmp_path):
    rows = [
        ticket(f"T{number:05}", initial_message='a "quoted",\r\nline ' * 200)
        for number in range(5000)
    ]
    write_files(tmp_path, {"export.csv": csv_text(*rows)})
    output_df = run_etl(
        spark, str(tmp_path / "export.csv"), str(tmp_path / "out"), source_format="csv"
    )
    assert_same_rows(
        output_df["ticket_id", "extra_col"], [(row["ticket_id"], 1) for row in rows]
    )
    export_df = read_export(spark, str(tmp_path / "export.csv"), piece_bytes=1 << 20)
    assert export_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_read_export_keeps_extra_columns_and_enforces_required_columns(spark, tmp_path):
    wide_csv = csv_text(ticket(team="7"), columns=["Team", *TICKET_COLUMNS])
    write_files(tmp_path, {"in/a.csv": wide_csv, "in/_SUCCESS": "{}", "in/empty": ""})
    assert_same_rows(
        read_export(spark, str(tmp_path / "in"))["team", "ticket_id"], [("7", "T1")]
    )
    write_files(
        tmp_path, {"in/b.csv": csv_text(ticket(), columns=COLUMNS_WITHOUT_REGION)}
    )
    with pytest.raises(MissingColumnsError, match="region"):
        read_export(spark, str(tmp_path / "in"))


def test_missing_column_fails_before_output_is_modified(spark, export, tmp_path):
    invalid_source = str(tmp_path / "narrow")
    target = str(tmp_path / "out")
    run_etl(spark, export(ticket()), target)
    tickets(spark, ticket("T2")).drop("region").write.parquet(invalid_source)
    with pytest.raises(MissingColumnsError, match="region"):
        run_etl(spark, invalid_source, target)
    assert values(spark.read.parquet(target)) == ["T1"]


def test_etl_rejects_output_path_containing_input(spark, export, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run_etl(spark, export(ticket()), str(tmp_path))


@pytest.mark.parametrize("target", ["home", "home/notes.txt"])
def test_etl_does_not_overwrite_unrelated_files(spark, export, tmp_path, target):
    write_files(tmp_path, {"home/notes.txt": "keep"})
    with pytest.raises(FileExistsError, match="notes.txt"):
        run_etl(spark, export(ticket()), str(tmp_path / target))
    assert (tmp_path / "home/notes.txt").read_text() == "keep"


def test_loads_raw_zone_and_reports_rejected_files(lake):
    files = {
        "raw/a.csv": csv_text(ticket("T1")),
        "raw/2024/_b": csv_text(
            ticket("T2"),
            columns=[name.upper() for name in TICKET_COLUMNS[::-1]],
            line_end="\n",
        ),
        "raw/narrow.csv": csv_text(ticket("T3"), columns=COLUMNS_WITHOUT_REGION),
        "raw2/c.csv": csv_text(ticket("T4")),
    }
    write_files(lake.root, files)
    for _ in range(2):
        result = load_raw_zone(lake)
        assert_same_rows(
            result.processed.select("ticket_id", "region"), [("T1", "Eu"), ("T2", "Eu")]
        )
        assert_same_rows(
            result.rejected.select("object_key", "missing_columns"),
            [("raw/narrow.csv", "region")],
        )


def test_detects_gzip_by_magic_bytes_and_rejects_corrupt_files(lake):
    text = csv_text(*[ticket()] * 50)
    gzipped = gzip.compress(text.encode())
    # The last two files are deliberately corrupt.
    files = {
        "raw/a.csv": gzipped,
        "raw/b.gz": text,
        "raw/cut.gz": gzipped[:-5],
        "raw/flipped.gz": gzipped[:-8] + bytes(8),
    }
    write_files(lake.root, files)
    result = load_raw_zone(lake, with_source=True)
    counts = result.processed.groupBy("object_key", "compressed").count()
    assert_same_rows(counts, [("raw/a.csv", True, 50), ("raw/b.gz", False, 50)])
    assert values(result.rejected, "reason") == ["cannot be unpacked"] * 2


def test_extra_columns_are_merged_into_table_schema(lake):
    extra = {"a.b c": " x ", "content": "007", "is_resolved": "no", "": "nameless"}
    files = {
        "raw/plain.csv": csv_text(ticket("T1")),
        "raw/wide.csv": csv_text(
            ticket("T2") | extra, columns=[*TICKET_COLUMNS, *map(str.upper, extra)]
        ),
        "raw/rejected.csv": "other\n1",
    }
    write_files(lake.root, files)
    assert len(load_raw_zone(lake, extra_columns=True).processed.columns) == 23 + 2
    actual = lake.catalog.sql(
        "SELECT ticket_id, `a.b c`, content, is_resolved FROM processed_snapshot"
    )
    assert_same_rows(actual, [("T1", None, None, 1), ("T2", " x ", "007", 1)])


def test_catalogs_very_wide_schema(lake):
    names = [*TICKET_COLUMNS, *(f"c{number}" for number in range(1990))]
    write_files(lake.root, {"raw/wide.csv": csv_text(ticket(c1989=7), columns=names)})
    assert catalog_raw_folder(lake).count() == 2010
    assert values(lake.catalog.sql("SELECT c1989 FROM raw_uploads"), "c1989") == [7]


@pytest.mark.parametrize("prefix", ["", "p", "processed/", "results/old/"])
def test_rejects_prefix_overlapping_output(lake, prefix):
    with pytest.raises(ValueError, match="own output"):
        load_raw_zone(lake, prefix)


def test_recataloging_raw_zone_picks_up_new_files(spark, lake):
    write_files(lake.root, {"raw/a.csv": csv_text(ticket())})
    catalog_raw_folder(lake)
    assert ("csat_score", "int") in spark.table(lake.catalog.raw_name("uploads")).dtypes

    wide_csv = csv_text(
        ticket("T2", csat_score="good", vip="true"), columns=["VIP", *TICKET_COLUMNS]
    )
    write_files(lake.root, {"raw/new/b.csv": wide_csv})
    catalog_raw_folder(lake)
    assert_same_rows(
        lake.catalog.sql("SELECT csat_score, vip FROM raw_uploads"),
        [("4", None), ("good", True)],
    )


def test_publishes_only_notified_files_without_duplicates(spark, lake):
    write_files(
        lake.root,
        {
            "raw/a b.csv": csv_text(ticket("T1")),
            "raw/unnamed.csv": csv_text(ticket("T2")),
        },
    )
    payloads = [
        make_s3_notification("raw/a+b.csv", "raw/gone.csv"),
        make_s3_notification("raw/a%20b.csv"),
        "ping",
    ]
    publish_notified(
        lake,
        messages(
            spark, *(make_message(number, text) for number, text in enumerate(payloads))
        ),
    )
    assert_same_rows(
        lake.catalog.sql("SELECT ticket_id, region FROM raw_uploads"), [("T1", "eu")]
    )
    assert_same_rows(
        lake.catalog.sql("SELECT object_key, region FROM processed_uploads"),
        [("raw/a b.csv", "Eu")],
    )


def test_incremental_notifications_publish_all_files(spark, lake):
    def notify(key):
        result = publish_notified(
            lake, messages(spark, make_message(1, make_s3_notification(key)))
        )
        return result and values(result.processed)

    write_files(lake.root, {"raw/a.csv": csv_text(ticket("T1")), "raw/note": "hello"})
    assert (notify("raw/a.csv"), notify("raw/early.csv")) == (["T1"], None)
    write_files(lake.root, {"raw/early.csv": csv_text(ticket("T2"))})
    assert notify("raw/note") == ["T1", "T2"]
    write_files(lake.root, {"raw/a.csv": csv_text(ticket("T33"))})
    assert notify("raw/a.csv") == ["T2", "T33"]


def test_notifications_outside_raw_zone_publish_nothing(spark, lake):
    write_files(lake.root, {"processed/a.csv": csv_text(ticket())})
    assert (
        publish_notified(
            lake,
            messages(spark, make_message(1, make_s3_notification("processed/a.csv"))),
        )
        is None
    )
    assert not spark.catalog.databaseExists(lake.database)


def test_notified_load_does_not_catalog_output_on_write_failure(spark, lake):
    write_files(
        lake.root,
        {"raw/a.csv": csv_text(ticket()), "processed": "a file in the way of the zone"},
    )
    with pytest.raises(StepFailed, match="'write'"):
        publish_notified(
            lake, messages(spark, make_message(1, make_s3_notification("raw/a.csv")))
        )
    assert spark.catalog.tableExists(lake.catalog.raw_name("uploads"))
    assert not spark.catalog.tableExists(lake.catalog.processed_name("uploads"))


def test_strict_load_publishes_or_quarantines_every_row(spark, lake):
    valid_rows = [
        ticket("T1"),
        ticket("T1"),
        ticket("T2", resolution_time_hours=None, csat_score=None),
    ]
    invalid_rows = [
        ticket("T3"),
        ticket("T3", agent_first_reply=None),
        ticket(None, created_at="soon", resolution_time_hours=math.nan, csat_score=0),
    ]
    result = validation.validate_and_load(
        lake, tickets(spark, *valid_rows, *invalid_rows)
    )
    assert values(result.published) == ["T1", "T1", "T2"]
    assert result.quarantined.columns == [*TICKET_COLUMNS, "reasons"]
    assert values(result.quarantined, "reasons") == [
        "id_conflict",
        "id_conflict",
        "no_id,bad_time,bad_hours,bad_csat",
    ]


def test_strict_load_publishes_nothing_on_row_count_mismatch(spark, lake, monkeypatch):
    monkeypatch.setattr(validation, "transform_tickets", lambda df, rules: df.limit(1))
    with pytest.raises(StepFailed) as exc_info:
        validation.validate_and_load(lake, tickets(spark, ticket("T1"), ticket("T2")))
    assert isinstance(exc_info.value.__cause__, CheckFailed)
    assert not lake.table("tickets").exists()
