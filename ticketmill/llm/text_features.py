"""Vectorized text features: code points, hashed character n-grams and word hashes. Null texts are treated as empty."""

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from ticketmill.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

_SPACE = 0x20
_INVERSE_GOLDEN_RATIO_64 = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))

# An odd multiplier near 2**32 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def to_code_points(texts: pa.Array, padding: str = "") -> RaggedArray:
    """Return the code points of each text, with `padding` added on both sides."""
    strings = [f"{padding}{text or ''}{padding}" for text in texts.to_pylist()]
    return RaggedArray.of_lengths(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"), [*map(len, strings)]
    )


def normalize_texts(texts: pa.Array, char_class: str) -> RaggedArray:
    """Lowercase each text, pad both ends with a space, and replace characters outside `char_class` with spaces."""
    codes = to_code_points(texts, " ")
    return RaggedArray(
        _translation_table(char_class, lower=True).take(codes.values), codes.bounds
    )


def words(texts: pa.Array) -> RaggedArray:
    """Return a case-insensitive 64-bit hash of each run of letters, marks and digits."""
    return _hash_words(normalize_texts(texts, r"[\p{L}\p{M}\p{N}]"))


def hash_raw_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of each whitespace-delimited word, without normalization."""
    codes = to_code_points(texts, " ")
    return _hash_words(
        RaggedArray(
            _translation_table(r"\S", lower=False).take(codes.values), codes.bounds
        )
    )


def ngram_buckets(
    codes: RaggedArray, sizes: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket (below `2**bits`) of the n-gram starting at each character.

    Callers should ignore bucket 0, which holds n-grams that overrun their text or contain only spaces.
    """
    symbols = np.where(codes.values == _SPACE, np.uint32(0), codes.values)
    hashes = np.zeros(len(symbols), np.uint32)
    for size in range(1, max(sizes) + 1):
        next_symbols = symbols[size - 1 :]
        hashes ^= hashes >> np.uint32(15)
        hashes[: len(next_symbols)] += next_symbols
        hashes *= _GOLDEN_RATIO_32
        if size in sizes:
            buckets = (hashes >> np.uint32(32 - bits)).astype(np.intp)
            for offset in range(1, size):
                buckets[np.maximum(codes.bounds[1:] - offset, codes.starts)] = 0
            yield buckets


def _hash_words(codes: RaggedArray) -> RaggedArray:
    """Compute a polynomial hash of each space-delimited word. Every row must begin and end with a space."""
    in_word = codes.values != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    before_word = boundaries[0::2]
    word_end = boundaries[1::2]
    prefix = np.cumsum(codes.values * powers(GOLDEN_RATIO_64, len(in_word)))
    hashes = (prefix[word_end] - prefix[before_word]) * powers(
        _INVERSE_GOLDEN_RATIO_64, len(in_word)
    )[before_word]
    return RaggedArray(mix64(hashes), np.searchsorted(before_word, codes.bounds))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """Return `base**1` through `base**count`, modulo 2**64."""
    cached = _precomputed_powers(base)
    return cached[:count] if count <= len(cached) else np.cumprod(np.full(count, base))


class RollingHash:
    """Constant-time hashing of any contiguous range in a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self._totals = np.concatenate(
            [[np.uint64(0)], np.cumsum(symbols * powers(GOLDEN_RATIO_64, len(symbols)))]
        )
        self._inverse = powers(_INVERSE_GOLDEN_RATIO_64, len(symbols) + 1)

    def of(
        self, start: np.ndarray, end: np.ndarray, offset: np.ndarray | int = 0
    ) -> np.ndarray:
        """Hash `symbols[start:end]` as if it began at `offset`. Hashes of ranges placed end to end are additive."""
        return (self._totals[end] - self._totals[start]) * self._inverse[start - offset]


@cache
def _precomputed_powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.full(1 << 19, base))


@cache
def _translation_table(char_class: str, lower: bool) -> np.ndarray:
    """Build a code point lookup table that keeps `char_class`, optionally lowercased, and maps the rest to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = codes.tobytes().decode("utf-32-le", "surrogatepass")
    if lower:
        for upper_match in regex.finditer(r"[\p{Lu}\p{Lt}]", all_chars):
            codes[upper_match.start()] = ord(upper_match[0].lower()[0])
    table = np.full(len(codes), _SPACE, np.uint32)
    for match in regex.finditer(f"{char_class}+", all_chars):
        table[match.start() : match.end()] = codes[match.start() : match.end()]
    return table
