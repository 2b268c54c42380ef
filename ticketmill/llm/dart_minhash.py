"""Weighted word shingles, DartMinHash signatures (Christiani, 2020), and exact weighted Jaccard similarity.

Each element defines a region of unbounded height whose width is the element's weight. Hashing generates random points
(darts) in that region at a rate of one per unit square. Darts depend only on the element, so two sets share exactly
those within the smaller weight. Each dart maps to one signature coordinate, which stores the minimum dart height. The
probability that two signatures agree in a coordinate then equals the weighted Jaccard similarity. Only the lowest
darts are generated, so `k` coordinates cost about `elements + k log k` steps instead of `elements * k`.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash

from ticketmill.llm.arrays import (
    RaggedArray,
    combine_hashes,
    mix64,
    places,
    expand_counts,
)
from ticketmill.llm.text_features import RollingHash, words

# Poisson(1) CDF scaled to 64 bits. A square whose hash is at least entry i contains more than i darts.
_POISSON_CDF = (
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(14)]) * 2.0**64
).astype(np.uint64)

# A dart's height packs its square's level into the high bits and this many bits of its hash into the low bits.
_HEIGHT_BITS = np.uint64(40)

# Darts per coordinate in each iteration. Sets with unfilled coordinates get another iteration at higher levels.
_DARTS_PER_THROW = 3

# Number of shared shingles per dense matrix multiplication.
_DENSE_COLUMNS = 2048


def hash_shingles(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted hashes of each text's word shingles, including duplicates.

    A text with fewer than `shingle_size` words yields one shingle. A text with no words yields a hash of its raw
    content, so it matches only identical texts.
    """
    word_hashes = words(texts)
    counts = np.maximum(word_hashes.lengths - shingle_size + 1, 1)
    rows, offsets = expand_counts(counts)
    starts = word_hashes.starts[rows] + offsets
    ends = np.minimum(starts + shingle_size, word_hashes.bounds[rows + 1])
    result = RaggedArray.of_lengths(
        mix64(RollingHash(word_hashes.values).of(starts, ends)), counts
    )
    for row in np.flatnonzero(word_hashes.lengths == 0):
        result[row][0] = xxhash.xxh3_64_intdigest((texts[row].as_py() or "").encode())
    for row in range(len(result)):
        result[row].sort()
    return result


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Scale each nonzero count `n` to `1 + ln n`, so repeated shingles add weight without dominating a text."""
    return np.log(np.maximum(counts, 1)) + (counts > 0)


def weighted_sets(sorted_shingles: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct shingles of each row and their weights."""
    run_starts, counts = _find_runs(sorted_shingles)
    return RaggedArray(
        sorted_shingles.values[run_starts],
        np.searchsorted(run_starts, sorted_shingles.bounds),
    ), sublinear_tf(counts)


def dart_signatures(
    sets: RaggedArray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute each set's signature: the minimum dart height in each of `num_hashes` coordinates.

    Sets must be non-empty. Regions are split into unit squares, which is efficient for weights of about 1 or more.
    Much smaller weights would cause most darts to be rejected.
    """
    elements, columns = expand_counts(np.ceil(weights).astype(np.int64))
    rows = sets.rows[elements]
    widths = weights[elements] - columns
    seeds = combine_hashes(sets.values[elements], columns)
    levels_per_iteration = np.ceil(
        _DARTS_PER_THROW * num_hashes / RaggedArray(weights, sets.bounds).sums()
    ).astype(np.int64)
    sentinel = np.uint64(np.iinfo(np.uint64).max)
    signatures = np.full((len(sets), num_hashes), sentinel)
    iteration = 0
    while len(rows):
        strips, levels = expand_counts(levels_per_iteration[rows])
        levels += iteration * levels_per_iteration[rows][strips]
        square_hashes = combine_hashes(seeds[strips], levels)
        for dart_idx, cutoff in enumerate(_POISSON_CDF):
            occupied = np.flatnonzero(square_hashes >= cutoff)
            if not len(occupied):
                break
            square_hashes = square_hashes[occupied]
            strips = strips[occupied]
            levels = levels[occupied]
            darts = combine_hashes(square_hashes, dart_idx)
            x_offsets, bucket_draws = (
                mix64(darts).view("<u4").reshape(-1, 2).T / 2.0**32
            )
            heights = (
                levels.view(np.uint64) << _HEIGHT_BITS
                | darts >> np.uint64(64) - _HEIGHT_BITS
            )
            heights[x_offsets >= widths[strips]] = sentinel
            np.minimum.at(
                signatures.reshape(-1),
                rows[strips] * num_hashes
                + (bucket_draws * num_hashes).astype(np.int64),
                heights,
            )
        is_incomplete = (signatures == sentinel).any(axis=1)[rows]
        rows = rows[is_incomplete]
        widths = widths[is_incomplete]
        seeds = seeds[is_incomplete]
        iteration = iteration + 1
    return signatures


def weighted_jaccard(
    sorted_shingles: RaggedArray, left: slice, right: slice
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of every row in `left` to every other row in `right`.

    Each occurrence of a shingle is treated as a separate element with its marginal weight. The sum of the minimum
    weights then equals the weight of the intersection, which can be computed as a matrix product.
    """
    occurrence_idx = places(_find_runs(sorted_shingles)[1])
    weights = sublinear_tf(occurrence_idx + 1) - sublinear_tf(occurrence_idx)
    masses = RaggedArray(weights, sorted_shingles.bounds).sums()

    elements = combine_hashes(sorted_shingles.values, occurrence_idx)
    order = np.argsort(elements)
    doc_freqs = _find_runs(RaggedArray.of_lengths(elements[order], [len(order)]))[1]
    shared = RaggedArray.of_lengths(
        order[np.repeat(doc_freqs > 1, doc_freqs)], doc_freqs[doc_freqs > 1]
    )
    intersection = np.zeros((len(masses[left]), len(masses[right])))
    for start in range(0, len(shared), _DENSE_COLUMNS):
        end = min(start + _DENSE_COLUMNS, len(shared))
        chunk = slice(shared.bounds[start], shared.bounds[end])
        incidence = np.zeros((len(masses), end - start))
        incidence[
            sorted_shingles.rows[shared.values[chunk]], shared.rows[chunk] - start
        ] = 1
        intersection += (
            incidence[left]
            * weights[shared.values[shared.starts[start:end]]]
            @ incidence[right].T
        )
    return intersection / (masses[left, None] + masses[None, right] - intersection)


def _find_runs(rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values within a row. Rows must be non-empty."""
    is_run_start = np.ones(len(rows.values), bool)
    is_run_start[1:] = rows.values[1:] != rows.values[:-1]
    is_run_start[rows.starts] = True
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))
