"""End-to-end tests for CLI commands in typical operator workflows."""

import pytest

from tests.builders import (
    csv_text,
    make_message,
    messages,
    make_s3_notification,
    write_files,
    ticket,
    updates,
    values,
    version,
)
from ticketmill.cli import main


@pytest.fixture
def run(lake, capsys):
    """Provide a function that runs a CLI command against the test lake and returns its stdout."""

    def run_command(command, *args):
        main([command, lake.root, *args, "--database", lake.database])
        return capsys.readouterr().out

    return run_command


def test_published_export_supports_reports_and_queries(run, export):
    run(
        "publish",
        export(ticket("T1", resolution_time_hours=30), ticket("T2")),
        "--by-region",
    )
    run("report", "breaches_by_plan")
    query = (
        "SELECT breach_rate FROM processed_breaches_by_plan WHERE tickets = :tickets"
    )
    assert "0.5" in run("sql", query, "--arg", "tickets=2")
    assert "handling_key" in run("star")


def test_validate_prints_rejection_reasons(run, export):
    assert "bad_csat" in run("validate", export(ticket(csat_score=9)))


def test_each_ingestion_mode_loads_raw_zone(spark, lake, run, tmp_path):
    write_files(lake.root, {"raw/a.csv": csv_text(ticket("T77"))})
    messages(spark, make_message(1, make_s3_notification("raw/a.csv"))).write.parquet(
        str(tmp_path / "events")
    )
    assert "csat_score" in run("catalog")
    for command in (
        ["load"],
        ["notified", str(tmp_path / "events")],
        ["ingest"],
        ["ingest", "--append"],
    ):
        assert "T77" in run(*command)
    tables = (
        "raw_uploads",
        "processed_snapshot",
        "processed_uploads",
        "processed_tickets",
        "processed_appended",
    )
    assert (
        run(
            "sql",
            " UNION ALL ".join(f"SELECT ticket_id FROM {table}" for table in tables),
        ).count("T77")
        == 5
    )


def test_merges_updates_and_records_history(spark, lake, run, export, tmp_path):
    updates_path = str(tmp_path / "versions")
    updates(spark, version(1, "T1", hour=0, status="open")).write.parquet(updates_path)
    run("store", export(ticket("T1"), ticket("T2", created_at=None)))
    assert "2024-03" in run("merge", updates_path)
    assert "Open" in run("history", updates_path)
    assert "Open" in run("stream", "queue_counts", updates_path)

    run("compact", "tickets_by_month")
    run("merge", updates_path)
    assert values(lake.table("tickets_by_month").read(), "status") == [
        "Open",
        "Resolved",
    ]
    assert lake.table("tickets_by_month").head().partition_by == "created_month"


def test_erases_customer_and_expires_old_versions(lake, run, export):
    write_files(
        lake.root,
        {"raw/a.csv": csv_text(ticket("T77", customer_id="C2"), ticket("T88"))},
    )
    assert "raw/a.csv" in run("erase", "C2", "C3")
    assert "T77" not in run("load", "--with-source", "--extra-columns")
    run("publish", export(ticket()))
    run("publish", export(ticket()))
    run("clean", "tickets")
    assert list(lake.table("tickets").versions()) == [2]


def test_etl_transforms_csv_export_with_reader_options(spark, tmp_path):
    write_files(
        tmp_path, {"in.csv": csv_text(ticket(csat_score=None)).replace(",", ";")}
    )
    paths = [str(tmp_path / "in.csv"), str(tmp_path / "out")]
    main(
        ["etl", *paths, "--format", "csv", "--option", "sep=;", "--rules", "corrected"]
    )
    assert values(spark.read.parquet(paths[1]), "csat_bucket") == [None]


def test_trains_model_and_scores_tickets(export, tmp_path, capsys):
    model_args = ["issue_type", str(tmp_path / "model")]
    main(["train", *model_args, export(ticket())])
    main(["score", *model_args, export(ticket(issue_type=None))])
    assert "Defect" in capsys.readouterr().out


def test_saves_named_query_result_as_csv(spark, small_tables, tmp_path):
    main(["query", "sla_breach_by_plan", small_tables, "--save", str(tmp_path)])
    (output_file,) = tmp_path.rglob("*.csv")
    assert output_file.read_text().startswith(
        "sla_plan,tickets,resolved,breached,breach_rate\n"
    )
