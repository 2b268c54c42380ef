"""Tokenize texts with a vocabulary from the `tokenizers` library.

Byte-level BPE never merges across pre-tokenizer boundaries. Texts are therefore split at positions guaranteed to be
such boundaries, and each distinct chunk is encoded once. This gives the same ids as encoding the whole text, at a
fraction of the cost. Special token strings that appear in a text are treated as ordinary text.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticketmill.llm.arrays import RaggedArray
from ticketmill.llm.tasks import Batches, slice_batches, slices
from ticketmill.sources import paths

# Enough text for most chunks to occur several times.
_SLICE_BYTES = 5 << 20

# The tokenizer needs on the order of a hundred bytes of memory per input byte in a single call.
_CALL_BYTES = 1 << 15

# Above this size, a worker evicts the newer half of its cache. Frequent chunks are seen early, so they stay cached.
_CACHE_BYTES = 24 << 20

# Byte class flags: ASCII letters; other ASCII; and lead bytes of characters that cannot be whitespace.
_LETTER, _OTHER_ASCII, _VISIBLE = 1, 2, 4
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    (_LETTER if bytes([byte]).isalpha() else _OTHER_ASCII * (byte < 0x80))
    | _VISIBLE * (byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES)
    for byte in range(256)
)


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the URI of a tokenizer file on the submitting machine. `directory` defaults to `$TOKENIZER_DIR`."""
    return "file://" + os.path.abspath(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


class Vocabulary:
    """A tokenizer file, read once and broadcast so that executors do not need access to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(paths.read_text(spark, path))

    def size(self) -> int:
        """Return the maximum token id plus one."""
        return max(Tokenizer.from_str(self._definition.value).get_vocab().values()) + 1

    def encode(
        self, batches: Batches, end_id: int | None = None
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield batch slices with the token ids of each `text`, followed by `end_id` if given. Runs inside a task."""
        encoder = _get_encoder(self._definition.value)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids = encoder.encode(batch["text"])
            if end_id is not None:
                ids = RaggedArray.of_lengths(
                    np.insert(ids.values, ids.bounds[1:], end_id), ids.lengths + 1
                )
            yield batch, ids


class ChunkEncoder:
    """A tokenizer with a bounded cache of encoded chunks. Tokenizers other than byte-level BPE receive whole texts."""

    def __init__(self, tokenizer_json: str, memo_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
        self._memo_bytes = memo_bytes
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the unsigned 32-bit token ids of each text. Null texts have no tokens."""
        utf8 = RaggedArray.of_bytes(texts)
        is_boundary = (
            _safe_chunk_boundaries(utf8.values)
            if self._can_cut
            else np.zeros(len(utf8.values) + 1, bool)
        )
        is_boundary[utf8.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = (
            RaggedArray(utf8.values, boundaries)
            .to_binary()
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids = RaggedArray.of_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices), "<u4"
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, utf8.bounds)]
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, encoding and caching any misses.

        The cache is the probe side of the lookup, which avoids building a hash table over the whole cache.
        """
        chunk_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        if len(misses):
            new = chunks.take(misses)
            encoded = (
                self._call_library(new[row_slice])
                for row_slice in slices(new, _CALL_BYTES, row_bytes=8)
            )
            self._chunks, self._ids = pa.concat_arrays(
                [self._chunks, new]
            ), pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices)
        while (
            len(self._chunks)
            and self._chunks.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        return ids

    def _call_library(self, chunks: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            chunks.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return RaggedArray.of_lengths(
            np.array(encoding.ids, "<u4"), lengths
        ).to_binary()


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


def _safe_chunk_boundaries(utf8: np.ndarray) -> np.ndarray:
    """Mark boundaries before a space followed by a visible character, and between an ASCII letter and other ASCII."""
    byte_classes = np.frombuffer(utf8.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[:-2] = (utf8[:-1] == 0x20) & (byte_classes[1:] & _VISIBLE > 0)
    is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (
        byte_classes[1:] & _OTHER_ASCII > 0
    )
    return is_boundary
