"""Toxicity scoring with a linear classifier on naive Bayes features (Wang and Manning, 2012).

The features are hashed character n-grams within word boundaries, with sublinear term frequency `1 + ln(count)`. Each
is scaled by its log-count ratio between toxic and clean texts, and a logistic regression is fitted on the result.
A long text contains thousands of n-grams whose ratios are just noise, which would outweigh the few toxic ones. Each
ratio is therefore shrunk according to its statistical significance, and text length is added as a feature.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ticketmill.llm.arrays import RaggedArray
from ticketmill.llm.relations import lot, text_or_empty
from ticketmill.llm.tasks import (
    Batches,
    ColumnValues,
    add_text_columns,
    distributed_bincount,
    map_batches,
    slice_batches,
)
from ticketmill.llm.text_features import normalize_texts, ngram_buckets
from ticketmill.workspace import releasing_stages, stage

_NGRAM_SIZES = 4, 6, 8
_HASH_BITS = 20

# Critical value of the likelihood-ratio test at p = 0.001, under the null that an n-gram is independent of the label.
_CHI_SQUARED_THRESHOLD = 10.83

# Strength of the elastic-net penalty, before dividing by the number of training examples.
_REGULARIZATION = 1.0

# The length feature is nearly constant for texts much shorter than this many characters.
_TYPICAL_TEXT_LENGTH = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are `bias` plus the weighted features. `weights` include the log-count ratios."""

    weights: np.ndarray
    length_weight: float
    bias: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> ToxicityModel:
    """Fit the model on the full text of the documents that have a `toxic` value of 0 or 1 in `labels`.

    Null labels and labels with no matching document are ignored. Texts are deduplicated, and labelled toxic if any
    duplicate is. Null text is treated as empty. With only one class or no examples, all texts get the same score, which
    is below 0.5 unless toxic examples are the majority.

    Args:
        max_examples: Maximum training sample size, which also limits the labels broadcast for the join to `docs`.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sampled_labels = valid_labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("long").alias("label")
    )
    sampled_labels = sampled_labels.orderBy(lot(), "label").limit(max_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with releasing_stages():
        examples = stage(texts.groupBy("text").agg(F.max("label").alias("label"))).rows
        num_examples, num_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        ratios = log_count_ratios(*_document_frequencies(examples))
        selected_buckets = np.flatnonzero(ratios)
        if not len(selected_buckets):
            return ToxicityModel(
                ratios, 0.0, math.log((num_toxic + 1) / (num_examples - num_toxic + 2))
            )
        regression = LogisticRegression(
            regParam=_REGULARIZATION / num_examples,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        model = regression.fit(stage(_scaled_features(examples, ratios)).rows)
    coefficients = model.coefficients.toArray()
    ratios[selected_buckets] *= coefficients[:-1]
    return ToxicityModel(ratios, coefficients[-1], model.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted`, which is 1 if the score is at least 0.5.

    Scores depend only on the text, so duplicate rows and null ids have no effect. Null and empty texts are scored from
    the model's bias alone, and an empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model, model.weights != 0)
    )

    def score_texts(texts: pa.Array) -> ColumnValues:
        local_model, bucket_mask = broadcast_model.value
        buckets, term_freqs = _extract_features(texts, bucket_mask)
        ngram_logits = np.bincount(
            buckets.rows, local_model.weights[buckets.values] * term_freqs, len(buckets)
        )
        scores = 0.5 + 0.5 * np.tanh(
            (
                local_model.bias
                + ngram_logits
                + local_model.length_weight * _length_feature(texts)
            )
            / 2
        )
        return scores, (scores >= 0.5).astype(np.int32)

    return add_text_columns(docs, score_texts, "score double, predicted int")


def log_count_ratios(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> np.ndarray:
    """Return each feature's naive Bayes log-count ratio, shrunk to 0 as its G-statistic falls to the critical value."""
    ratios = np.zeros(len(clean_counts), np.float32)
    if not clean_counts.any() or not toxic_counts.any():
        return ratios
    observed_buckets = np.flatnonzero(clean_counts + toxic_counts)
    counts = np.stack([clean_counts[observed_buckets], toxic_counts[observed_buckets]])
    class_proportions = counts.sum(axis=1, keepdims=True) / counts.sum()
    g_statistic = 2 * (
        counts
        * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * class_proportions))
    ).sum(axis=0)
    log_clean, log_toxic = np.log(counts / class_proportions + 1)
    ratios[observed_buckets] = (log_toxic - log_clean) * (
        1 - _CHI_SQUARED_THRESHOLD / np.maximum(g_statistic, _CHI_SQUARED_THRESHOLD)
    )
    return ratios


def _extract_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's sorted distinct buckets and sublinear term frequencies, filtered by `bucket_mask` if given."""
    codes = normalize_texts(texts, r"[\p{L}\p{M}\p{N}]")
    word_index = np.cumsum(codes.values == ord(" "), dtype=np.int32)
    key_arrays = []
    for size, buckets in zip(
        _NGRAM_SIZES, ngram_buckets(codes, _NGRAM_SIZES, _HASH_BITS)
    ):
        positions = np.flatnonzero(
            buckets > 0 if bucket_mask is None else bucket_mask.take(buckets)
        )
        positions = positions[word_index[positions] == word_index[positions + size - 2]]
        key_arrays.append(codes.rows[positions] << _HASH_BITS | buckets[positions])
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(codes) + 1) << _HASH_BITS)
    return RaggedArray(keys & (1 << _HASH_BITS) - 1, offsets), 1 + np.log(counts)


def _length_feature(texts: pa.Array) -> np.ndarray:
    return np.log1p(pc.utf8_length(texts).to_numpy() / _TYPICAL_TEXT_LENGTH)


def _document_frequencies(examples: DataFrame) -> np.ndarray:
    """Count the clean and the toxic examples that contain each hash bucket."""

    def label_bucket_keys(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text"):
            buckets, _ = _extract_features(batch["text"])
            yield batch["label"].to_numpy()[buckets.rows] << _HASH_BITS | buckets.values

    return distributed_bincount(examples, label_bucket_keys, 2 << _HASH_BITS).reshape(
        2, -1
    )


def _scaled_features(examples: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Convert examples to sparse vectors over the buckets with a nonzero ratio, followed by the length feature."""
    broadcast_ratios = examples.sparkSession.sparkContext.broadcast(ratios)

    def vectorize(batches: Batches) -> Iterator[ColumnValues]:
        bucket_mask = broadcast_ratios.value != 0
        selected_buckets = np.flatnonzero(bucket_mask)
        for batch in slice_batches(batches, "text"):
            buckets, term_freqs = _extract_features(batch["text"], bucket_mask)
            end_offsets = buckets.bounds[1:]
            indices = np.insert(
                np.searchsorted(selected_buckets, buckets.values),
                end_offsets,
                len(selected_buckets),
            )
            values = np.insert(
                broadcast_ratios.value[buckets.values] * term_freqs,
                end_offsets,
                _length_feature(batch["text"]),
            )
            sparse_vector = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(selected_buckets) + 1, np.int32),
                "indices": RaggedArray.of_lengths(
                    indices, buckets.lengths + 1
                ).to_lists(),
                "values": RaggedArray.of_lengths(
                    values, buckets.lengths + 1
                ).to_lists(),
            }
            yield batch["label"], pa.record_batch(sparse_vector).to_struct_array()

    return map_batches(
        examples,
        vectorize,
        StructType().add("label", DoubleType()).add("features", VectorUDT()),
    )
