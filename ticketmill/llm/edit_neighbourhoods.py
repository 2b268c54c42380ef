"""Hashed deletion neighbourhoods and bounded edit distance checks for symbol sequences."""

from collections.abc import Iterator

import numpy as np

from ticketmill.llm.arrays import RaggedArray, combine_hashes, expand_counts
from ticketmill.llm.text_features import RollingHash


def deletion_variants(
    lines: RaggedArray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the line indices, hashes and gaps of all variants for each deletion count from 0 to `max_edits`.

    A gap is the position of a deleted symbol, measured as the number of remaining symbols before it.
    """
    rolling_hash = RollingHash(lines.values)
    rows = np.arange(len(lines))
    prefix_hash = np.zeros(len(lines), np.uint64)
    suffix_start = lines.starts
    gaps = np.zeros((len(lines), 0), np.int32)
    for deletions in range(max_edits + 1):
        ends = lines.bounds[rows + 1]
        prefix_len = suffix_start - lines.starts[rows] - deletions
        yield rows, combine_hashes(
            prefix_hash + rolling_hash.of(suffix_start, ends, prefix_len),
            lines.lengths[rows] - deletions,
        ), gaps
        if deletions < max_edits:
            parents, offsets = expand_counts(ends - suffix_start)
            rows = rows[parents]
            suffix_start = suffix_start[parents]
            prefix_len = prefix_len[parents]
            prefix_hash = prefix_hash[parents] + rolling_hash.of(
                suffix_start, suffix_start + offsets, prefix_len
            )
            suffix_start = suffix_start + offsets + 1
            gaps = np.column_stack([gaps[parents], prefix_len + offsets])


def anchors(lines: RaggedArray, max_edits: int, shortest: int) -> RaggedArray:
    """Return blocking keys for lines of at least `shortest` symbols, such that lines within `max_edits` share a key.

    By the pigeonhole principle, at least one of `max_edits + 1` disjoint segments is unchanged and preceded by no more
    edits than segments. The first thus matches as a prefix, the last as a suffix, and the others within a small shift.
    """
    rolling_hash = RollingHash(lines.values)
    is_long = lines.lengths >= shortest
    starts = lines.starts[is_long]
    lengths = lines.lengths[is_long]
    hashes = []
    for match_length in (lengths, np.maximum(lengths - max_edits, shortest)):
        width = _quantize_widths(match_length // (max_edits + 1))
        offsets = [
            (segment, segment * width + shift)
            for segment in range(max_edits)
            for shift in range(-segment, segment + 1)
        ]
        for segment, offset in [*offsets, (max_edits, lengths)]:
            segment_start = starts + np.minimum(offset, lengths - width)
            hashes.append(
                combine_hashes(
                    rolling_hash.of(segment_start, segment_start + width), segment
                )
            )
    hashes = np.sort(np.column_stack(hashes), axis=1)
    is_distinct = np.diff(hashes, axis=1, prepend=hashes[:, :1] - np.uint64(1)) != 0
    counts = np.zeros(len(lines), np.int64)
    counts[is_long] = is_distinct.sum(axis=1)
    return RaggedArray.of_lengths(hashes[is_distinct].view(np.int64), counts)


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches):
        return True
    pos = mismatches[0]
    return max_edits > 0 and any(
        within_edit_distance(left[pos + i :], right[pos + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _quantize_widths(widths: np.ndarray) -> np.ndarray:
    """Round down to three significant bits so that most lines share a segment width with all possible matches."""
    dropped_bits = np.maximum(np.frexp(widths)[1] - 3, 0)
    return widths >> dropped_bits << dropped_bits
