"""Exact token counts from a histogram of tokenized document lengths.

A single pass tokenizes the corpus and counts documents by length. Suffix sums over that small table then give the
totals, any quantile and the tokens retained at any context limit, without rescanning the text.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.relations import text_or_empty, with_prefix_sums
from ticketmill.llm.tasks import Batches, ColumnValues, map_batches
from ticketmill.llm.tokenizing import Vocabulary
from ticketmill.workspace import stage

# A text is under 2**31 bytes, so there are at most 2**17 bands of 2**14 lengths each.
_BAND_BITS = 14


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length `n_tokens`, measured on full texts without special tokens.

    Only `text` is read. Null and empty texts have length 0, duplicate rows all count, and empty input gives no rows.

    Returns:
        `n_tokens` and `n_docs`; the suffix sums `docs_at_least` and `tokens_at_least` over documents of at least this
        length; `total_docs` and `total_tokens`; `quantile`, the fraction of documents of at most this length; and
        `truncated_tokens`, the total if every document were truncated to this length.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Batches) -> Iterator[ColumnValues]:
        for _, ids in vocabulary.encode(batches):
            yield (ids.lengths,)

    lengths = map_batches(
        docs.select(text_or_empty().alias("text")), count_tokens, "n_tokens long"
    )
    counts = stage(
        lengths.groupBy("n_tokens").agg(
            F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens")
        )
    )
    return with_prefix_sums(
        counts.rows, "n_tokens", _BAND_BITS, ["docs", "tokens"]
    ).selectExpr(
        "n_tokens",
        "docs AS n_docs",
        "docs_total - docs_before AS docs_at_least",
        "tokens_total - tokens_before AS tokens_at_least",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
        "(docs_before + docs) / docs_total AS quantile",
        "tokens_before + n_tokens * (docs_total - docs_before) AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` when documents are truncated to each context `limit`."""
    with_limits = histogram.withColumn(
        "limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    )
    exceeds_limit = F.col("n_tokens") > F.col("limit")
    suffix_sums = with_limits.groupBy("limit", "total_tokens").agg(
        F.max(F.when(exceeds_limit, F.col("docs_at_least")).otherwise(0)).alias(
            "docs_cut"
        ),
        F.max(F.when(exceeds_limit, F.col("tokens_at_least")).otherwise(0)).alias(
            "their_tokens"
        ),
    )
    tokens_lost = F.col("their_tokens") - F.col("limit") * F.col("docs_cut")
    tokens_kept = F.col("total_tokens") - tokens_lost
    return suffix_sums.select(
        "limit",
        "docs_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability `share`, return the smallest `n_tokens` that covers that fraction of the documents."""
    exact_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    with_probabilities = histogram.withColumn("share", F.explode(exact_probabilities))
    candidates = with_probabilities.where(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
