"""Tests for publishing tables to the catalog, running SQL queries, and saving results."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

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
from tests.compare import assert_same_rows, get_executed_plan, count_shuffled_rows
from ticketmill import Lake, transform_tickets
from ticketmill.plans import merge
from ticketmill.plans.adhoc import BREACH_LIST_SQL, run_sql
from ticketmill.plans.publish import (
    register_processed_table,
    register_all_tables,
    publish,
    run_gated_publish,
)
from ticketmill.plans.queries import region_partitioned_publish
from ticketmill.plans.steps import StepFailed
from ticketmill.reports.queries import region_daily_volume
from ticketmill.sources.catalog import Catalog
from ticketmill.sources.sinks import (
    detect_large_partitions,
    write_parquet,
    write_partitioned,
)


def published(lake):
    return lake.catalog.sql("SELECT * FROM processed_tickets")


def make_tickets_in_regions(spark, *regions):
    return transform_tickets(
        tickets(spark, *(ticket(region=region) for region in regions))
    )


def test_csv_export_is_cataloged_and_published(lake):
    write_files(
        lake.root,
        {"raw/a.csv": csv_text(ticket("T1")), "raw/sub/b.csv": csv_text(ticket("T2"))},
    )
    assert values(run_gated_publish(lake, f"{lake.root}/raw", source_format="csv")) == [
        "T1",
        "T2",
    ]
    assert values(lake.catalog.sql("SELECT region FROM raw_tickets"), "region") == [
        "eu",
        "eu",
    ]


def test_large_multiline_csv_is_published_by_multiple_tasks(lake):
    message = 'a "made-up", long\nmessage ' * 200
    ids = [f"T{i:04}" for i in range(5000)]
    write_files(
        lake.root,
        {
            "raw/large.csv": csv_text(
                *(ticket(ticket_id, initial_message=message) for ticket_id in ids)
            )
        },
    )
    for _ in range(2):
        assert (
            values(
                run_gated_publish(
                    lake,
                    f"{lake.root}/raw/large.csv",
                    source_format="csv",
                    run_id="same",
                )
            )
            == ids
        )
    raw_df = lake.catalog.sql("SELECT initial_message FROM raw_tickets")
    assert (
        values(raw_df.distinct(), "initial_message") == [message]
        and len(raw_df.inputFiles()) > 1
    )
    assert list(lake.table("tickets", "parsed").versions()) == [1]


def test_register_raw_infers_csv_schema(lake):
    files = {
        "raw/a.csv": "id,at\nT1,2024-03-01T10:00:00\n",
        "raw/b/c": "id,at\nT2,2024-03-01 12:00:00+02:00",
    }
    write_files(lake.root, files)
    df = lake.catalog.register_raw("visits", f"{lake.root}/raw")
    assert_same_rows(
        df, [(ticket_id, datetime(2024, 3, 1, 10)) for ticket_id in ("T1", "T2")]
    )


def test_failed_write_keeps_previous_snapshot_visible(lake, export):
    run_gated_publish(lake, export(ticket("T1")))
    second_export = export(ticket("T2"))
    with pytest.raises(StepFailed, match="'write'"):
        run_gated_publish(
            lake,
            second_export,
            transform=lambda df: with_failing_row(transform_tickets(df)),
            run_id="second",
        )
    assert values(published(lake)) == ["T1"]

    run_gated_publish(lake, second_export, run_id="second")
    assert values(published(lake)) == ["T2"]
    assert len(lake.table("tickets").unused_folders()) == 2


def test_failure_reports_step_name_and_skips_downstream_steps(lake, export, tmp_path):
    with pytest.raises(StepFailed, match="'catalog input'"):
        run_gated_publish(lake, str(tmp_path / "nowhere"))
    with pytest.raises(StepFailed, match="'transform'"):
        run_gated_publish(
            lake,
            export(ticket()),
            transform=lambda df: transform_tickets(df.drop("region")),
        )
    assert not Path(lake.path("processed")).exists()


def test_restart_registers_committed_snapshot_without_rewriting(
    lake, export, monkeypatch
):
    run_gated_publish(lake, export(ticket("T1")))
    second_export = export(ticket("T2"))
    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="'catalog output'"
    ):
        patch.delattr(Catalog, "register_folders")
        run_gated_publish(lake, second_export, run_id="second")
    assert values(published(lake)) == ["T1"]

    locations_before = lake.table("tickets").locations()
    assert values(run_gated_publish(lake, second_export, run_id="second")) == ["T2"]
    assert lake.table("tickets").locations() == locations_before


def test_new_catalog_discovers_all_lake_tables(spark, lake):
    publish(
        lake, "tickets", make_tickets_in_regions(spark, "eu", ""), partition_by="region"
    )
    write_parquet(
        make_tickets_in_regions(spark, "eu"), lake.path("processed", "snapshot")
    )
    merge.store_by_month(lake, tickets(spark, ticket("T1")))
    merge.merge_updates(lake, updates(spark, version(1, "T2", 0, created_at=None)))

    new_lake = Lake(spark.newSession(), lake.root, f"{lake.database}_later")
    assert values(register_processed_table(new_lake, "tickets"), "region") == ["", "Eu"]
    register_all_tables(new_lake)
    assert values(new_lake.catalog.sql("SELECT * FROM processed_snapshot")) == ["T1"]
    assert values(spark.table(new_lake.catalog.processed_name("tickets_by_month"))) == [
        "T1",
        "T2",
    ]


def test_multi_folder_tables_are_reregistered_from_storage(spark, lake):
    for status in ("open", "closed"):
        lake.table("appended").append(
            tickets(spark, ticket(status=status)), separate_by=F.col("status")
        )
        changes_df = tickets(spark, ticket(status=status), ticket(status, status="new"))
        lake.table("keyed").supersede(changes_df, ["ticket_id"])
    merge.store_by_month(lake, tickets(spark), "empty")
    lake.table("empty").replace_partitions(lake.table("empty").read(), [])
    register_all_tables(lake)
    files_before = set(Path(lake.root).rglob("*"))

    lake.catalog.drop()
    assert not [
        table
        for table in spark.catalog.listTables(lake.database)
        if not table.isTemporary
    ]
    register_all_tables(lake)
    for name, statuses in {
        "appended": ["closed", "open"],
        "keyed": ["closed", "new", "new"],
        "empty": [],
    }.items():
        assert (
            values(spark.table(lake.catalog.processed_name(name)), "status") == statuses
        )
    assert set(Path(lake.root).rglob("*")) == files_before


def test_concurrent_writer_fails_on_commit_conflict(spark, lake):
    table = lake.table("tickets")
    with pytest.raises(FileExistsError):
        table.replace(
            tickets(spark, ticket("slow")),
            check=lambda _: table.replace(tickets(spark, ticket("quick"))),
        )
    assert values(table.read()) == ["quick"]


def test_head_returns_latest_commit(spark, lake):
    table = lake.table("numbers")
    assert table.head() is None
    for expected_version in range(1, 11):
        table.append(spark.range(1))
        assert table.head().version == expected_version
    assert table.read().count() == 10


def test_republish_updates_catalog_schema(spark, lake):
    df = make_tickets_in_regions(spark, "eu")
    publish(lake, "tickets", df.withColumn("old", F.lit(1)))
    publish(lake, "tickets", df.withColumn("new", F.lit(1)))
    assert published(lake).columns == [*df.columns, "new"]


def test_region_partition_values_round_trip(spark, lake):
    publish(
        lake, "tickets", make_tickets_in_regions(spark, "gone"), partition_by="region"
    )
    regions = [
        "eu",
        "EU",
        "eu ",
        "",
        " ",
        "007",
        "1e3",
        "n/a",
        "a=b",
        "100%",
        "%41",
        "océanie",
        "..",
        None,
    ]
    df = make_tickets_in_regions(
        spark, *regions, "a/" * 70, "a/" * 71, "日" * 90, "~long-1"
    )
    assert_same_rows(publish(lake, "tickets", df, partition_by="region"), df)
    assert_same_rows(lake.table("tickets").read().fillna("", ["region"]), df)
    assert_same_rows(
        write_partitioned(df, lake.path("results", "plain")).fillna("", ["region"]), df
    )


def test_only_small_partitions_are_shuffled_into_one_file_each(spark, tmp_path):
    regions = ["eu", None, "apac"] * 300 + [f"rare{i}" for i in range(12)] * 4
    raw_df = tickets(spark, *(ticket(region=region) for region in regions))
    raw_df.repartition(4).write.parquet(str(tmp_path / "tickets.parquet"))
    results = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: results.append(region_partitioned_publish(spark, str(tmp_path))),
        )
        < 200
    )
    assert_same_rows(results[0], transform_tickets(raw_df))
    assert (
        results[0]
        .where("region LIKE 'Rare%'")
        .select(F.input_file_name())
        .distinct()
        .count()
        == 12
    )


@pytest.mark.parametrize(
    "large", [["", None, "日" * 90, "a/b=%41"], [" ", "007"]], ids=["escaped", "plain"]
)
def test_special_values_and_duplicates_are_preserved_in_skewed_partitions(
    spark, lake, large
):
    df = make_tickets_in_regions(
        spark, "", None, "日" * 90, "a/b=%41", " ", "007", *large * 40
    ).replace("Unknown", None, "region")
    assert_same_rows(
        publish(lake, "tickets", df, "region", rereadable=True),
        df.fillna("", ["region"]),
    )
    assert_same_rows(
        publish(lake, "tickets", df.limit(0), "region", rereadable=True), []
    )


def test_number_of_large_partitions_is_capped(spark):
    assert (
        spark.range(20).where(detect_large_partitions(spark.range(20), ["id"])).count()
        == 4
    )
    assert detect_large_partitions(spark.range(100), ["id"]) is None


def test_region_filter_prunes_other_partitions(spark, lake):
    publish(
        lake,
        "tickets",
        make_tickets_in_regions(spark, "eu", "apac", "long" * 99),
        partition_by="region",
    )
    for partition_dir in ("region=Apac", "region=~long-*"):
        (data_file,) = Path(lake.root).rglob(f"{partition_dir}/*.parquet")
        data_file.write_text("deliberately no longer Parquet")
    assert values(published(lake).where("region = 'Eu'")) == ["T1"]


def test_daily_volume_pushes_down_region_and_date_filters(spark, small_tables):
    plan = get_executed_plan(region_daily_volume(spark, small_tables))
    assert "= Eu" in plan.partition("PartitionFilters:")[2]
    assert "GreaterThanOrEqual(created_at" in plan.partition("PushedFilters:")[2]


def test_write_partitioned_overwrites_all_partitions(spark, tmp_path):
    write_partitioned(
        make_tickets_in_regions(spark, "eu", "apac"), str(tmp_path / "out")
    )
    assert values(
        write_partitioned(make_tickets_in_regions(spark, "eu"), str(tmp_path / "out")),
        "region",
    ) == ["Eu"]


def test_saved_query_result_preserves_values(spark, lake):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#hash",
        "null",
        "日本 🙂",
    ]
    breaches = (ticket(text, resolution_time_hours=float("nan")) for text in texts)
    publish(lake, "tickets", transform_tickets(tickets(spark, *breaches)))
    args = {"plan": "Gold", "limit": 24}
    saved_df = run_sql(lake, BREACH_LIST_SQL, args)
    assert saved_df.count() == len(texts)
    assert_same_rows(saved_df, lake.catalog.sql(BREACH_LIST_SQL, args))


def test_run_sql_binds_parameters_and_retains_previous_results(lake):
    first_df = run_sql(lake, "SELECT :plan AS plan", {"plan": "x' OR '1' = '1"})
    second_df = run_sql(lake, "SELECT ? AS n, array(2) AS n, NULL AS nothing", [1])
    assert_same_rows(first_df, [("x' OR '1' = '1",)])
    assert_same_rows(second_df, [(1, "[2]", None)])


def test_saved_single_column_result_preserves_null_rows(lake):
    assert values(
        run_sql(lake, "SELECT explode(array('a', '', NULL)) AS text"), "text"
    ) == ["", "a", None]


def test_statement_without_result_set_writes_no_output(spark, lake):
    run_sql(lake, "CREATE VIEW answer AS SELECT 42 AS n")
    assert not Path(lake.path("results")).exists()
    assert spark.catalog.currentDatabase() == "default"


def test_table_name_validation_rejects_sql_injection(lake):
    with pytest.raises(ValueError, match="only letters"):
        lake.catalog.register_processed("x; DROP TABLE y", lake.root)
