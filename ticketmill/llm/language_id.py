"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1/-1 bits. For each bit, a binary naive Bayes classifier over hashed character n-grams
separates the positive languages from the negative ones. Codewords differ in about half their bits, so decoding
tolerates a few bit errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): for each language, a bit is
weighted by its classifier's accuracy on that language's training documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.arrays import RaggedArray
from ticketmill.llm.relations import lot, text_or_empty
from ticketmill.llm.tasks import (
    Batches,
    ColumnValues,
    add_text_columns,
    distributed_bincount,
    slice_batches,
)
from ticketmill.llm.text_features import normalize_texts, ngram_buckets
from ticketmill.workspace import releasing_stages, stage

UNDETERMINED = "und"
LETTER = r"\p{L}"

_NGRAM_SIZES = 1, 2, 3, 4

# N-grams are hashed into 2**17 buckets, or fewer if the language-by-bucket count matrix would exceed 2**24 cells.
_HASH_BITS, _CELL_BITS = 17, 24

# Use an exhaustive code, with one bit per binary split, for up to this many languages.
_MAX_EXHAUSTIVE_LANGUAGES = 6

# Smooth each class with this fraction of the other's n-gram frequencies so that no single n-gram can decide a bit.
_LEAKAGE = 0.02

# Inverse softmax temperature for converting losses to scores. Typical text in a known language scores about 0.99.
_SHARPNESS = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `codewords` and `bit_weights` have one row per language; `classifiers` has one per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin for each text: typically about 1 or -1, and 0 if there is no evidence."""
        char_codes = _normalize_letters(texts)
        sums = np.zeros((len(char_codes), len(self.classifiers)))
        ngram_counts = np.zeros(len(char_codes))
        for buckets in ngram_buckets(
            char_codes, _NGRAM_SIZES, self.classifiers.shape[1].bit_length() - 1
        ):
            ngram_counts += RaggedArray(
                np.minimum(buckets, 1), char_codes.bounds
            ).sums()
            for bit, weights in enumerate(self.classifiers):
                sums[:, bit] += RaggedArray(
                    weights.take(buckets), char_codes.bounds
                ).sums()
        return sums / np.maximum(ngram_counts, 1)[:, None]

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text against each codeword."""
        pos_weights = self.bit_weights * (self.codewords > 0)
        neg_weights = self.bit_weights * (self.codewords < 0)
        margins = np.clip(margins, -3, 3)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language, using an exhaustive code for few languages and Hadamard rows otherwise."""
    lang_ids = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 1 << max(num_languages - 1, 0)) >> lang_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (num_languages - 1).bit_length()) & lang_ids
        )
    return np.where(bits & 1, 1, -1)


def fit_language_model(
    labelled_docs: DataFrame, docs_per_language: int = 20_000
) -> LanguageModel:
    """Train a language identification model on the full `text` and the `lang` label of each document.

    Rows with a null `lang` or no letters are ignored. If no rows remain, the model has no languages.

    Args:
        docs_per_language: Languages with more rows than this are downsampled to approximately this many.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & text_or_empty().rlike(LETTER)
    )
    valid_docs = valid_docs.select(
        F.col("lang").cast("string"), "text", lot().alias("lot")
    )
    lang_counts = sorted(valid_docs.groupBy("lang").count().collect())
    codebook = codewords(len(lang_counts))
    hash_bits = min(_HASH_BITS, _CELL_BITS - len(lang_counts).bit_length())
    model = LanguageModel(
        tuple(lang for lang, _ in lang_counts),
        codebook,
        np.zeros((0, 1 << hash_bits)),
        np.ones(codebook.shape),
    )
    if not codebook.size:
        return model

    fractions = [docs_per_language / count for _, count in lang_counts]
    sampling_rates = pa.table(
        {"lang": model.languages, "number": range(len(lang_counts)), "share": fractions}
    )
    docs_with_rates = valid_docs.join(
        F.broadcast(spark.createDataFrame(sampling_rates)), "lang"
    )
    with releasing_stages():
        sample = stage(
            docs_with_rates.where("lot < share").select("number", "text")
        ).rows
        model = replace(
            model,
            classifiers=_fit_binary_classifiers(
                _count_ngrams(sample, len(lang_counts), hash_bits), codebook
            ),
        )
        return replace(model, bit_weights=_compute_bit_weights(sample, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_loss_gap: float = 0.05
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` columns, computed solely from each row's full text.

    If a text is null or has no letters, or the model has no languages, the result is `und` with score 0 and is not
    ambiguous. Ties go to the language that sorts first. Rows are classified independently, so duplicate rows and null
    ids have no effect. Empty input produces empty output.

    Args:
        min_loss_gap: A text is ambiguous if its two lowest codeword losses differ by less than this, as happens with
            an even mix of languages or an unknown script. A typical gap is above 1.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> ColumnValues:
        languages = model_bc.value.languages
        if not languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        losses = model_bc.value.losses(model_bc.value.margins(texts))
        gaps = losses - losses.min(axis=1, keepdims=True)
        predicted = pa.array([*languages, UNDETERMINED]).take(
            np.where(has_letter, gaps.argmin(axis=1), len(languages))
        )
        score = has_letter / np.exp(-_SHARPNESS * gaps).sum(axis=1)
        return predicted, score, has_letter & ((gaps < min_loss_gap).sum(axis=1) > 1)

    return add_text_columns(
        docs, predict_batch, "lang_pred string, score double, ambiguous boolean"
    )


def _normalize_letters(texts: pa.Array) -> RaggedArray:
    return normalize_texts(texts, r"[\p{L}\p{M}]")


def _count_ngrams(sample: DataFrame, num_languages: int, hash_bits: int) -> np.ndarray:
    def iter_bin_indices(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text"):
            char_codes = _normalize_letters(batch["text"])
            lang_offsets = np.repeat(
                batch["number"].to_numpy() << hash_bits, char_codes.lengths
            )
            for buckets in ngram_buckets(char_codes, _NGRAM_SIZES, hash_bits):
                yield lang_offsets + buckets

    counts = distributed_bincount(
        sample, iter_bin_indices, num_languages << hash_bits
    ).reshape(num_languages, -1)
    counts[:, 0] = 0
    return counts


def _fit_binary_classifiers(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute per-bit log-likelihood ratios, scaled to a mean margin of 1. Languages in a class have equal weight."""
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies = (counts / totals).astype(np.float32)
    smoothing = 0.5 / np.median(totals)
    classifiers = np.zeros((codebook.shape[1], counts.shape[1]), np.float32)
    for bit, signs in enumerate(codebook.T):
        pos_freqs = frequencies[signs > 0].mean(axis=0)
        neg_freqs = frequencies[signs < 0].mean(axis=0)
        log_ratios = np.log(
            (pos_freqs + _LEAKAGE * neg_freqs + smoothing)
            / (neg_freqs + _LEAKAGE * pos_freqs + smoothing)
        )
        classifiers[bit] = log_ratios / max(
            np.abs(frequencies @ log_ratios).mean(), 1e-6
        )
    return classifiers


def _compute_bit_weights(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute each classifier's accuracy per language, normalized so that each language's weights sum to 1."""
    model_bc = sample.sparkSession.sparkContext.broadcast(model)

    def iter_bin_indices(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text"):
            lang_ids = batch["number"].to_numpy()
            codebook = model_bc.value.codewords
            rows, bits = np.nonzero(
                model_bc.value.margins(batch["text"]) * codebook[lang_ids] > 0
            )
            yield lang_ids[rows] * codebook.shape[1] + bits

    correct_counts = (
        distributed_bincount(sample, iter_bin_indices, model.codewords.size).reshape(
            model.codewords.shape
        )
        + 1
    )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
