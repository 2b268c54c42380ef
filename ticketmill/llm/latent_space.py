"""Latent semantic analysis of passages: TF-IDF vectors reduced by a distributed randomised SVD (Halko et al., 2011).

The passage-term matrix is never materialised. Each task multiplies its passages by a thin dense matrix and Spark sums
the partial products. Feature hashing maps words to a fixed number of terms, which bounds the broadcast size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.arrays import RaggedArray, expand_counts
from ticketmill.llm.relations import text_or_empty
from ticketmill.llm.tasks import (
    Batches,
    ColumnValues,
    distributed_bincount,
    map_batches,
    slice_batches,
)
from ticketmill.llm.text_features import words

PASSAGE_WORDS = 16

_TERM_BITS = 18

# Term id used to pad short passages. Its weight is zero.
_PADDING = 1 << _TERM_BITS

# Extra random projections beyond the target rank, to improve the chance of capturing the top singular vectors.
_OVERSAMPLING = 8

# Query terms and this many of the most frequent corpus terms each get a dedicated basis row.
# The remaining terms share the same number of additional rows.
_CORPUS_ROWS = 1 << 13

# Limit the tasks per core, because each task emits a matrix the size of the basis.
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Passages:
    """Texts split into near-equal chunks of at most `PASSAGE_WORDS` words.

    Each passage has a source text index in `rows`, word offsets in `starts` and `ends`, and a padded row of `terms`.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray


def split_passages(word_hashes: RaggedArray) -> Passages:
    """Split texts, given as sequences of word hashes, into passages."""
    passage_counts = -(-word_hashes.lengths // PASSAGE_WORDS)
    rows, passage_indices = expand_counts(passage_counts)
    starts, ends = (
        word_hashes.lengths[rows] * (passage_indices + step) // passage_counts[rows]
        for step in (0, 1)
    )
    terms = np.full((len(rows), PASSAGE_WORDS), _PADDING)
    terms[np.arange(PASSAGE_WORDS) < (ends - starts)[:, None]] = (
        word_hashes.values >> np.uint64(64 - _TERM_BITS)
    )
    return Passages(rows, starts, ends, terms)


@dataclass(frozen=True)
class LatentSpace:
    """Per-term `idf` weights and a projection `basis`. `places` maps terms to basis rows; unseen terms use zero row 0."""

    idf: np.ndarray
    places: np.ndarray
    basis: np.ndarray

    def weights(self, passages: Passages) -> np.ndarray:
        """Return per-word weights. Within a passage, a term's weights sum to `idf * sqrt(term frequency)`."""
        terms = passages.terms.T.astype(np.int32, order="C")
        term_counts = sum((terms == column).view(np.uint8) for column in terms)
        return self.idf.take(passages.terms) / np.sqrt(term_counts, dtype=np.float32).T

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' TF-IDF vectors into the latent space."""
        return _weighted_sums(
            self.basis, self.places.take(passages.terms), self.weights(passages)
        )


def fit_latent_space(docs: DataFrame, queries: DataFrame, rank: int) -> LatentSpace:
    """Fit a latent space that distinguishes query passages from corpus passages.

    IDF is computed over all corpus passages, and the SVD over all query and corpus passages together. Both inputs
    get the same total weight, because the corpus's most frequent words would otherwise dominate every
    dimension.
    """
    text_dfs = (
        docs.select(text_or_empty().alias("text")),
        queries.select(text_or_empty().alias("text")).distinct(),
    )
    counts = [_passage_frequencies(df) for df in text_dfs]
    idf = (np.log((counts[0][_PADDING] + 1) / (counts[0] + 1)) + 0.1).astype(np.float32)
    idf[_PADDING] = 0
    weighted_dfs = [
        df.withColumn("weight", F.lit(1 / max(n[_PADDING], 1)))
        for df, n in zip(text_dfs, counts)
    ]
    basis_rows = _assign_basis_rows(*(n[:_PADDING] for n in counts))
    random_basis = np.random.default_rng(0).standard_normal(
        (basis_rows.max() + 1, rank + _OVERSAMPLING), np.float32
    )
    random_basis[0] = 0
    return _fit_nystrom_svd(
        weighted_dfs[0].union(weighted_dfs[1]),
        LatentSpace(idf, basis_rows, random_basis),
        rank,
    )


def _assign_basis_rows(
    corpus_counts: np.ndarray, query_counts: np.ndarray
) -> np.ndarray:
    """Map each observed term to a basis row, starting at 1."""
    query_terms = np.flatnonzero(query_counts)
    corpus_terms = np.flatnonzero((corpus_counts > 0) & (query_counts == 0))
    corpus_terms, ranks = corpus_terms[
        np.argsort(-corpus_counts[corpus_terms], kind="stable")
    ], np.arange(len(corpus_terms))
    basis_rows = np.zeros(_PADDING + 1, np.int32)
    basis_rows[query_terms] = np.arange(1, len(query_terms) + 1)
    basis_rows[corpus_terms] = (
        len(query_terms) + 1 + np.minimum(ranks, _CORPUS_ROWS + ranks % _CORPUS_ROWS)
    )
    return basis_rows


def _passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the passages containing each term. Index `_PADDING` holds the total passage count."""

    def extract_term_ids(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text"):
            terms = np.sort(split_passages(words(batch["text"])).terms, axis=1)
            yield terms[np.diff(terms, axis=1, append=_PADDING) != 0]
            yield np.full(len(terms), _PADDING)

    return distributed_bincount(texts, extract_term_ids, _PADDING + 1)


def _fit_nystrom_svd(
    texts: DataFrame, random_space: LatentSpace, rank: int
) -> LatentSpace:
    """Approximate the top singular vectors in a single pass over the texts (Nystrom method; Tropp et al., 2017)."""
    sketch = _gram_product(texts, random_space)
    eigenvalues, eigenvectors = _top_eigenpairs(random_space.basis.T @ sketch)
    gram_factor = sketch @ (eigenvectors / np.sqrt(eigenvalues))
    eigenvalues, eigenvectors = _top_eigenpairs(gram_factor.T @ gram_factor)
    return replace(
        random_space,
        basis=gram_factor @ (eigenvectors / np.sqrt(eigenvalues))[:, :rank],
    )


def _top_eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above the numerical tolerance, in descending order, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues.max(initial=0))[::-1]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _gram_product(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute `A.T @ A @ space.basis`, where rows of `A` are passage TF-IDF vectors scaled to squared norm `weight`."""
    broadcast_space = texts.sparkSession.sparkContext.broadcast(space)

    def compute_partial_product(batches: Batches) -> Iterator[ColumnValues]:
        local_space = broadcast_space.value
        product = np.zeros(local_space.basis.shape, np.float32)
        for batch in slice_batches(batches, "text"):
            passages = split_passages(words(batch["text"]))
            squared_norms = np.square(local_space.idf.take(passages.terms)).sum(axis=1)
            scales = (batch["weight"].to_numpy()[passages.rows] / squared_norms).astype(
                np.float32
            )
            basis_rows = local_space.places.take(passages.terms)
            weights = local_space.weights(passages)
            _scatter_add(
                product,
                basis_rows,
                weights,
                _weighted_sums(local_space.basis, basis_rows, weights)
                * scales[:, None],
            )
        nonzero_rows = 1 + np.flatnonzero(product[1:].any(axis=1))
        yield nonzero_rows, *np.ascontiguousarray(product[nonzero_rows].T)

    names = [f"x{column}" for column in range(space.basis.shape[1])]
    product = np.zeros(space.basis.shape, np.float32)
    coalesced = texts.coalesce(
        _TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    )
    partials = map_batches(
        coalesced,
        compute_partial_product,
        "place long, " + ", ".join(f"{name} float" for name in names),
    )
    totals = (
        partials.groupBy("place")
        .agg(*(F.expr(f"float(sum({name})) AS {name}") for name in names))
        .toArrow()
    )
    for column, name in enumerate(names):
        product[totals["place"].to_numpy(), column] = totals[name].to_numpy()
    broadcast_space.destroy()
    return product


def _weighted_sums(
    vectors: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted sum of the `vectors` selected by each row of `indices`, in chunks to limit memory use."""
    sums = np.empty((len(indices), 1, vectors.shape[1]), np.float32)
    chunk_size = max(1024 // indices.shape[1], 1)
    for start in range(0, len(indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.matmul(
            weights[chunk, None], vectors.take(indices[chunk], axis=0), out=sums[chunk]
        )
    return sums[:, 0]


def _scatter_add(
    product: np.ndarray,
    basis_rows: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
) -> None:
    """Add each passage's weighted vector to its terms' rows in place, batching rows with similar occurrence counts."""
    keys = np.sort(
        basis_rows.ravel().astype(np.int64) << 32 | np.arange(basis_rows.size)
    )
    rows, word_indices = keys >> 32, keys & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(rows, prepend=0))
    counts = np.diff(starts, append=len(rows))
    size_buckets = np.ceil(np.log2(counts))
    for bucket in np.unique(size_buckets):
        run_starts = starts[size_buckets == bucket]
        run_lengths = counts[size_buckets == bucket]
        offsets = np.arange(run_lengths.max())
        run_indices = word_indices.take(run_starts[:, None] + offsets, mode="clip")
        run_weights = weights.ravel().take(run_indices) * (
            offsets < run_lengths[:, None]
        )
        product[rows[run_starts]] += _weighted_sums(
            vectors, run_indices // PASSAGE_WORDS, run_weights
        )
