"""Tests that joins, windows and graph traversals match naive implementations and spread hot keys across partitions."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from ticketmill.operators.graph import connected_components, find_roots
from ticketmill.operators.joins import broadcast_limit, join_lookup
from ticketmill.operators.raking import rake
from ticketmill.operators.rollups import with_rollups
from ticketmill.operators.skew import detect_hot_keys
from ticketmill.operators.versions import get_latest_versions
from ticketmill.operators.windows import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from ticketmill.session import settings_applied
from ticketmill.sources.tables import read_table
from ticketmill.workspace import get_shared_folder, stage

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, a tenth a null key, and other keys have 2-3 rows."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 7 != 0, F.floor(row_id / 4))
    return spark.range(NUM_ROWS, numPartitions=8).select(
        key.alias("key"), "id", (row_id % 11 - 5).alias("value")
    )


@pytest.fixture
def uncoalesced(spark, as_if_large):
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_rows(df):
    return max(
        Counter(
            row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
        ).values()
    )


def test_hot_keys_are_detected_by_relative_frequency(spark, skewed, as_if_large):
    assert_same_rows(
        skewed.where(detect_hot_keys(skewed, ["key"])).select("key").distinct(),
        [(0,), (None,)],
    )
    assert (
        detect_hot_keys(
            spark.range(NUM_ROWS).select((F.col("id") % 100).alias("key")), ["key"]
        )
        is None
    )


def test_split_window_matches_plain_window_and_reduces_skew(skewed, uncoalesced):
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "*",
        (F.sum("value").over(window) - F.col("value")).alias("before"),
        (
            F.sum("value").over(Window.partitionBy("key")) - F.sum("value").over(window)
        ).alias("after"),
        F.lag("id").over(window).alias("previous"),
        F.lead("id").over(window).alias("next"),
    )
    aggregates = {"before": sum_before("value"), "after": sum_after("value")}
    actual = with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        **aggregates,
        previous=max_before("id"),
        next=min_after("id")
    )
    assert_same_rows(actual, expected)
    assert (
        max_partition_rows(actual)
        < NUM_ROWS / 5
        < NUM_ROWS / 3
        <= max_partition_rows(expected)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    spark, skewed, uncoalesced, how
):
    lookup = spark.range(0, NUM_ROWS, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined = join_lookup(skewed, lookup, ["key"], how)
    assert_same_rows(joined, skewed.join(lookup, "key", how))
    assert max_partition_rows(joined) < NUM_ROWS / 4


def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, skewed, uncoalesced
):
    running_totals = with_running_aggregates(
        skewed, ["key"], ["id"], before=sum_before("value")
    )
    joined = join_lookup(running_totals, skewed.groupBy("key").count(), ["key"], "left")
    first_result = joined.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert len(first_result) == NUM_ROWS
    assert_same_rows(joined.collect(), first_result)


def test_lookup_broadcast_uses_in_memory_size_not_disk_size(spark, skewed):
    small = spark.range(2000).select(F.col("id").alias("key"))
    compressible = small.withColumn(
        "text", F.repeat(F.lit("x"), broadcast_limit(spark) // 1000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(join_lookup(skewed, small, ["key"]))
    assert "Broadcast" not in get_executed_plan(
        join_lookup(skewed, compressible, ["key"]).select(F.length("text"))
    )


def test_old_versions_are_dropped_before_shuffle(spark, small_tables):
    plan = get_executed_plan(
        get_latest_versions(read_table(spark, small_tables, "ticket_updates"))
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_rollups_match_cube(skewed):
    cube = skewed.cube("key", "value").agg(F.grouping_id(), F.count("*"))
    assert_same_rows(
        with_rollups(skewed, ["key", "value"])
        .groupBy("key", "value", "rolled_up")
        .count(),
        cube,
    )


def test_roots_are_found_at_any_depth(spark):
    chain = [(node, node - 1) for node in range(1, 3000)]
    actual = find_roots(make_df(spark, chain, "node int, parent int"))
    assert_same_rows(actual, [(node, parent, 0, node) for node, parent in chain])


def test_connected_components_match_naive_implementation(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 2999) for leaf in range(2000, 2300)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(300)),
        (5000, 5000),
    ]
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    actual = connected_components(make_df(spark, edges, "a int, b int"))
    assert_same_rows(
        actual, [(node, min(component)) for node, component in components.items()]
    )


def test_raking_by_factors_matches_per_cell_rescaling(spark, as_if_large):
    rows = [
        ("a", "x", 1, 9),
        ("a", None, 4, 5),
        (None, "x", 2, 3),
        (None, None, 3, 20),
        ("b", "y", 1, 1),
    ]
    weights = dict.fromkeys(rows, 1.0)
    for margin in (0, 1, 0, 1):
        for value in {row[margin] for row in rows}:
            cells = [row for row in rows if row[margin] == value]
            factor = sum(cell[3] for cell in cells) / sum(
                weights[cell] * cell[2] for cell in cells
            )
            weights |= {cell: weights[cell] * factor for cell in cells}
    raked = rake(
        make_df(spark, rows, "one string, two string, rated long, all long"),
        ["one", "two"],
        "rated",
        "all",
        2,
    )
    assert_same_rows(raked, [(*row, weight) for row, weight in weights.items()])


def test_intermediate_results_are_staged_in_configured_checkpoint_dir(
    spark, monkeypatch, tmp_path
):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default: conf.get(key, default)
    )
    assert stage(spark.range(3)).count == 3
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
