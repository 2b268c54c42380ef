"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their frequency rank in the corpus and encoded with Stream VByte, so the 256 most frequent
tokens take 1.25 bytes each. An output directory contains:

- `ids_by_rank.bin`: the token id of each rank, as unsigned 32-bit integers. Frequency ties are broken by id.
- `tokens-<position>.bin`: blocks of whole documents, in ascending `doc_id` order when the files are sorted by name. A
  block consists of a header (`TMV1`, then the document, token and data byte counts as 64-bit integers), the document
  ids and token counts as 64-bit integers, the control bytes and the data bytes. All integers are little-endian.
- `manifest/`: Parquet listing each `file`, its `n_docs`, `n_tokens`, `n_bytes` and global token offset `start`. It is
  written last, so a directory is complete if and only if it has a manifest.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm import stream_vbyte
from ticketmill.llm.arrays import RaggedArray
from ticketmill.llm.relations import text_or_empty, with_prefix_sums
from ticketmill.llm.tasks import (
    Batches,
    ColumnValues,
    distributed_bincount,
    map_batches,
    slice_batches,
)
from ticketmill.llm.tokenizing import Vocabulary
from ticketmill.sources import paths
from ticketmill.workspace import releasing_stages, stage

_MAGIC = b"TMV1"
_HEADER = struct.Struct("<4sQQQ")
_RANKS_FILE = "ids_by_rank.bin"
_MANIFEST = "manifest"

# Target block size, in bytes of uncompressed token ids.
_BLOCK_BYTES = 1 << 18

# `monotonically_increasing_id` numbers a partition's rows consecutively in this many low bits, below the partition id.
_ROW_BITS = 33


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 100_000_000,
) -> None:
    """Tokenize each full text, append `end_id`, and write the corpus to `output_dir`, which must not exist.

    A null or empty text is stored as just `end_id`. Rows with a duplicate `doc_id` are all stored, ordered by a hash
    of the text; rows with a null `doc_id` cannot be ordered and are dropped. Other columns are not read. Empty input
    gives a directory without token files. Executors write through PyArrow, which must be able to access `output_dir`.

    Args:
        file_tokens: Roll over to a new file after the block that reaches this many tokens. Documents are never split.
    """
    spark = docs.sparkSession
    if paths.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    vocabulary = Vocabulary(spark, tokenizer_path)
    vocab_size = max(vocabulary.size(), end_id + 1)
    dtype = np.min_scalar_type(vocab_size - 1)

    def get_token_ids(batches: Batches) -> Iterator[np.ndarray]:
        return (RaggedArray.of_bytes(batch["ids"], dtype).values for batch in batches)

    with releasing_stages():
        encoded = stage(_encode_in_order(docs, vocabulary, end_id, dtype)).rows
        ids_by_rank = np.argsort(
            -distributed_bincount(encoded.select("ids"), get_token_ids, vocab_size),
            kind="stable",
        )
        paths.create_file_atomically(
            spark,
            paths.join(output_dir, _RANKS_FILE),
            ids_by_rank.astype("<u4").tobytes(),
        )
        files = stage(
            _write_files(
                encoded,
                paths.qualified(spark, output_dir),
                ids_by_rank,
                dtype,
                file_tokens,
            )
        ).rows
        manifest = with_prefix_sums(files, "position", _ROW_BITS + 10, ["n_tokens"])
        manifest.selectExpr(
            "file", "n_docs", "n_tokens", "n_bytes", "n_tokens_before AS start"
        ).write.parquet(paths.join(output_dir, _MANIFEST))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the stored documents, with one task per file.

    Returns:
        `doc_id`; `start`, the document's global token offset; `n_tokens`; and `ids`, the original token ids as
        little-endian unsigned 32-bit integers.
    """
    uri = paths.qualified(spark, input_dir)
    ranks_bytes = paths.read_file(spark, paths.join(input_dir, _RANKS_FILE))
    ids_by_rank = spark.sparkContext.broadcast(np.frombuffer(ranks_bytes, "<u4"))

    def read_partition(batches: Batches) -> Iterator[ColumnValues]:
        file_system, root = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            offset = entry["start"]
            with file_system.open_input_stream(f"{root}/{entry['file']}") as stream:
                for doc_ids, ids in read_blocks(stream, ids_by_rank.value):
                    yield doc_ids, offset + ids.starts, ids.lengths, ids.to_binary()
                    offset += len(ids.values)
            if offset != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the tokens that the manifest lists"
                )

    manifest = spark.read.parquet(paths.join(input_dir, _MANIFEST))
    files = manifest.repartition(max(1, manifest.count()))
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_blocks(
    stream: BinaryIO, ids_by_rank: np.ndarray
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield the document ids and token ids of each block in a file. A data loader can call this without Spark."""
    while header := stream.read(_HEADER.size):
        magic, n_docs, n_tokens, n_data_bytes = _HEADER.unpack(header)
        if magic != _MAGIC:
            raise ValueError("not a block of a token file")
        doc_ids, lengths = np.frombuffer(stream.read(16 * n_docs), "<i8").reshape(
            2, n_docs
        )
        control = np.frombuffer(
            stream.read(stream_vbyte.control_bytes(n_tokens)), np.uint8
        )
        ranks = stream_vbyte.decode(
            control, np.frombuffer(stream.read(n_data_bytes), np.uint8), n_tokens
        )
        yield doc_ids, RaggedArray.of_lengths(ids_by_rank.take(ranks), lengths)


def _block(doc_ids: np.ndarray, ids: RaggedArray, ranks_by_id: np.ndarray) -> bytes:
    control, data = stream_vbyte.encode(ranks_by_id.take(ids.values))
    header = _HEADER.pack(_MAGIC, len(ids), len(ids.values), len(data))
    return b"".join([header, np.array([doc_ids, ids.lengths], "<i8"), control, data])


def _encode_in_order(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Return each document's `ids` and a `position` that increases with `doc_id`, with gaps only between partitions."""

    def encode_partition(batches: Batches) -> Iterator[ColumnValues]:
        for batch, ids in vocabulary.encode(batches, end_id):
            yield batch["doc_id"], RaggedArray(
                ids.values.astype(dtype), ids.bounds
            ).to_binary()

    texts = docs.where("doc_id IS NOT NULL").select(
        "doc_id", text_or_empty().alias("text")
    )
    # The text hash lets range partitioning split a skewed `doc_id`, such as one that covers a third of the rows.
    sort_keys = "doc_id", F.hash("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded = map_batches(sorted_texts, encode_partition, "doc_id long, ids binary")
    return encoded.withColumn("position", F.monotonically_increasing_id())


def _write_files(
    encoded: DataFrame,
    uri: str,
    ids_by_rank: np.ndarray,
    dtype: np.dtype,
    file_tokens: int,
) -> DataFrame:
    """Write the token files and return one row per file.

    Task retries are idempotent, and each file is moved to its final name only once it is complete.
    """
    ranks_by_id = encoded.sparkSession.sparkContext.broadcast(
        np.argsort(ids_by_rank).astype("<u4")
    )

    def write_partition(batches: Batches) -> Iterator[ColumnValues]:
        file_system, root = _resolve_filesystem(uri)
        for position, blocks in groupby(
            _blocks_by_file(batches, dtype, file_tokens), itemgetter(0)
        ):
            file_name = f"tokens-{position:019d}.bin"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            n_docs = n_tokens = 0
            with file_system.open_output_stream(temp_path) as stream:
                for _, doc_ids, ids in blocks:
                    stream.write(_block(doc_ids, ids, ranks_by_id.value))
                    n_docs, n_tokens = n_docs + len(ids), n_tokens + len(ids.values)
                n_bytes = stream.tell()
            file_system.move(temp_path, f"{root}/{file_name}")
            yield [file_name], [position], [n_docs], [n_tokens], [n_bytes]

    return map_batches(
        encoded,
        write_partition,
        "file string, position long, n_docs long, n_tokens long, n_bytes long",
    )


def _blocks_by_file(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, file_tokens: int
) -> Iterator[tuple[int, np.ndarray, RaggedArray]]:
    """Yield blocks keyed by their file's first position. A file ends when it is full or at a gap in the positions."""
    file_start = next_position = n_tokens = -1
    for batch in slice_batches(batches, "ids", _BLOCK_BYTES):
        positions = batch["position"].to_numpy()
        gap_indices = (np.flatnonzero(np.diff(positions) != 1) + 1).tolist()
        for start, end in zip([0, *gap_indices], [*gap_indices, len(batch)]):
            if positions[start] != next_position or n_tokens >= file_tokens:
                file_start, n_tokens = int(positions[start]), 0
            ids = RaggedArray.of_bytes(batch["ids"][start:end], dtype)
            yield file_start, batch["doc_id"][start:end].to_numpy(), ids
            next_position = positions[end - 1] + 1
            n_tokens = n_tokens + len(ids.values)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, which is unescaped and uses `s3a://` for S3."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
