"""Ragged arrays backed by flat NumPy buffers, and hash functions shared by the text operators."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray | list[int]) -> Self:
        return cls(values, prefix_sums(np.asarray(lengths, np.int64)))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> Self:
        """View an Arrow string or binary array as rows of `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.starts[non_empty])
        return sums

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:], dtype=totals.dtype)
    return totals


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, e.g. run lengths [2, 3] give [0, 1, 0, 1, 2]."""
    bounds = prefix_sums(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index `i` `counts[i]` times and return the indices with their positions within each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - prefix_sums(counts)[indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, in which every output bit depends on every input bit."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise with 64-bit values to produce new hashes."""
    return mix64(hashes * GOLDEN_RATIO_64 + np.asarray(values).view(np.uint64))
