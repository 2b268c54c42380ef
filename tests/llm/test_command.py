"""Tests for the corpus jobs CLI."""

from ticketmill.llm.__main__ import main
from ticketmill.llm.token_files import read_token_files


def test_stored_token_count_equals_histogram_total_plus_one_eos_per_document(
    spark, small_tables, tmp_path
):
    for job in ("token_length_histogram", "token_files"):
        main([job, small_tables, str(tmp_path / job)])
    histogram_row = spark.read.parquet(str(tmp_path / "token_length_histogram")).first()
    (stored_token_count,) = (
        read_token_files(spark, str(tmp_path / "token_files"))
        .groupBy()
        .sum("n_tokens")
        .first()
    )
    assert stored_token_count == histogram_row.total_tokens + histogram_row.total_docs
