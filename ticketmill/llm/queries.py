"""Queries that run the corpus operators with production settings on the tables in a data directory.

- `documents`: `doc_id`, `text`, and the language label `lang`.
- `labels`: `doc_id` and `toxic`, for a subset of the documents.
- `benchmark`: the `item_id` and `text` of evaluation items that must be excluded from training data.
- `embeddings`: `vec_id` and `embedding`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm.decontamination import find_leaks
from ticketmill.llm.language_id import fit_language_model, identify_languages
from ticketmill.llm.line_dedup import deduplicate_lines
from ticketmill.llm.near_duplicates import cluster_near_duplicates
from ticketmill.llm.packing import split_into_pieces, pack_pieces
from ticketmill.llm.secret_scan import (
    RANDOM_TOKEN_PATTERN,
    SECRET_PATTERNS,
    find_secrets,
    fit_secret_model,
    generate_labelled_tokens,
)
from ticketmill.llm.token_counts import length_histogram
from ticketmill.llm.token_files import read_token_files, write_token_files
from ticketmill.llm.tokenizing import resolve_tokenizer_path
from ticketmill.llm.top_k import quantize, top_k_inner_products
from ticketmill.llm.toxicity import fit_toxicity_model, score_toxicity
from ticketmill.sources.tables import read_table
from ticketmill.workspace import generate_staging_path

SEQUENCE_TOKENS = 2048

# End-of-document token ids for packed sequences and token files, respectively.
SEQUENCE_END_ID, FILE_END_ID = 0, 2


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within one word edit of an earlier line in the corpus."""
    return deduplicate_lines(_read_texts(spark, data_dir))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with the quantile and truncated total at each length."""
    return length_histogram(_read_texts(spark, data_dir), resolve_tokenizer_path())


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% flagged as `held_out` are excluded from training."""
    held_out = _assign_fold(4) == 2
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, quantized in steps of 1/1024."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% flagged as `held_out` are excluded from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's location and checksum."""
    output_dir = generate_staging_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir), output_dir, resolve_tokenizer_path(), FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, output_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document, or of each piece of a long document."""
    pieces = split_into_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(),
        SEQUENCE_TOKENS,
        SEQUENCE_END_ID,
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and supporting evidence."""
    return find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by known pattern, a digest of those spans, and all `spans` as a string."""
    docs = _read_texts(spark, data_dir)
    scanned = find_secrets(docs, fit_secret_model(generate_labelled_tokens(docs)))

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%s:%s", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(parts, ",")

    known_pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != RANDOM_TOKEN_PATTERN.kind
    )
    return scanned.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(format_spans(known_pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_TOKEN_PATTERN.kind),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _with_checksum(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
