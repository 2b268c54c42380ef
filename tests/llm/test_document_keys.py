"""Tests that distinct texts sharing a `doc_id` remain separate documents, even when their 32-bit hashes collide."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents
from ticketmill.llm.line_dedup import deduplicate_lines


def test_line_dedup_preserves_texts_with_32_bit_hash_collisions(spark):
    texts = spark.range(400_000).selectExpr(
        "concat('one ', id, repeat(concat('\\ntwo ', id), int(id % 2))) AS text"
    )
    texts_by_hash = texts.groupBy(F.hash("text")).agg(
        F.collect_list("text").alias("texts")
    )
    colliding_rows = collect_rows(
        texts_by_hash.where("size(texts) > 1").select(F.lit(7), F.explode("texts"))
    )
    assert len(colliding_rows) > 10
    assert_same_rows(
        deduplicate_lines(documents(spark, colliding_rows))["doc_id", "text"],
        colliding_rows,
    )
