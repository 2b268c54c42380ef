"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is written to
Parquet and read back, so losing an executor only requires rerunning its active tasks. Every stage except the last
preserves its input columns. All stages process texts without truncation and return empty output for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm.decontamination import drop_contaminated
from ticketmill.llm.language_id import (
    LETTER,
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from ticketmill.llm.line_dedup import deduplicate_lines
from ticketmill.llm.near_duplicates import drop_near_duplicates
from ticketmill.llm.packing import split_into_pieces, pack_pieces
from ticketmill.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS
from ticketmill.llm.relations import unpack_row
from ticketmill.llm.tokenizing import resolve_tokenizer_path
from ticketmill.session import configure
from ticketmill.sources.tables import read_table
from ticketmill.workspace import stage_result


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with no identifiable language: the text is null, has no letters, or is ambiguous.

    The model is trained on the documents' own non-null `lang` labels. If all labels are null, every text that
    contains a letter is kept. Duplicate rows get the same result.
    """
    configure(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    identified = identify_languages(_pack_row(docs), model)
    accepted = identified.where(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    )
    return unpack_row(accepted, {"text": F.col("text")})


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that duplicate an earlier line, and drop documents that lose all their lines.

    `n_chars` is recomputed for shortened texts. Null and blank texts have no lines to remove and are kept. Rows with
    the same ID and text get the same result.
    """
    configure(spark)
    deduplicated = deduplicate_lines(_pack_row(docs)).where(
        "lines_kept > 0 OR lines_removed = 0"
    )
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = F.when(
            F.col("lines_removed") > 0, length
        ).otherwise(F.col("row.n_chars"))
    return unpack_row(deduplicated, updated_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    configure(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows contaminated by an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token `ids` in chunks with a `sequence_id` and `offset`. Null text is treated as empty."""
    configure(spark)
    return pack_pieces(
        split_into_pieces(
            docs, resolve_tokenizer_path(), SEQUENCE_TOKENS, SEQUENCE_END_ID
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`. Only the final result is retained."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, data_dir, "documents")
        for _, stage_fn in STAGES[:-1]:
            docs = stage_result(spark, partial(stage_fn, spark, docs, data_dir)).rows
        return STAGES[-1][1](spark, docs, data_dir)

    return stage_result(spark, run_stages).rows


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a `row` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
