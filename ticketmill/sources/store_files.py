"""Executor-side file access through Arrow file systems, for cases that Spark's built-in sources cannot handle.

Spark's sources skip names that start with `_` or `.`, infer compression from the file name, and cannot split a file
with multiline fields. `object_store` distributes these calls across the cluster.
"""

import gzip
import os
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from ticketmill.functions import csv_text

GZIP_MAGIC = b"\x1f\x8b"

# A file whose first record does not end within this many bytes is treated as having no header.
HEAD_BYTES = 1 << 20

# Most uploads are small, so request latency to a remote store far exceeds transfer time.
_MAX_CONCURRENT_REQUESTS = 16

_FIRST_READ_BYTES = 1 << 12
_BATCH_BYTES, _ROW_BYTES = 4 << 20, 1 << 10
_DECODE_BATCH_ROWS = 64

# Approximate ratio of decompressed to compressed size for CSV text.
_GZIP_RATIO = 8

_HEAD = re.compile(csv_text.THROUGH_HEADER.encode())
_WHOLE_RECORDS = re.compile(f"(?:{csv_text.THROUGH_RECORD_END})*+".encode())
_CLOSING_QUOTE = re.compile(csv_text.THROUGH_CLOSING_QUOTE.encode())
_REST_OF_RECORD = re.compile(
    (csv_text.THROUGH_CLOSING_QUOTE + csv_text.THROUGH_RECORD_END).encode()
)


class StoreFiles:
    """File operations under one root. Each public method except `rewrite` yields the output rows for one input row."""

    def __init__(self, root: str):
        if urlsplit(root).scheme == "file":
            self._system = fs.LocalFileSystem()
            base = root.removeprefix("file:")
        else:
            self._system, base = fs.FileSystem.from_uri(
                re.sub(r"\As3[an]:", "s3:", root)
            )
        self._base = base.rstrip("/") + "/"

    def opened(
        self, object_key: str, size: int | None, modified: int | None
    ) -> Iterator[tuple]:
        """Yield the entry if it is a file, or its direct children if it is a directory. Only files have a size."""
        yield from (
            self._entries(object_key)
            if size is None
            else [(object_key, size, modified)]
        )

    def files_below(
        self, object_key: str, size: int | None, modified: int | None
    ) -> Iterator[tuple]:
        """Yield the entry if it is a file, otherwise recursively yield all files under it."""
        for entry in self.opened(object_key, size, modified):
            yield from self.files_below(*entry) if entry[1] is None else [entry]

    def find(self, object_key: str) -> Iterator[tuple]:
        """Yield the file entry for the key, if it exists. Keys that could escape the root are ignored."""
        if "\0" in object_key or {"", ".", ".."}.intersection(object_key.split("/")):
            return
        if (
            self._system.type_name == "local"
            and max(map(len, object_key.encode().split(b"/"))) > 255
        ):
            return
        if (info := self._system.get_file_info(self._base + object_key)).is_file:
            yield self._entry(info)

    def head(self, object_key: str, size: int, modified: int) -> Iterator[tuple]:
        """Yield the entry, its compression flag, its bytes through the end of the header, and any validation error.

        A compressed file is fully decompressed to detect corruption before any record is loaded.
        """
        with self._open(object_key, size) as file:
            compressed = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
            file.seek(0)
            stream = gzip.GzipFile(fileobj=file, mode="rb") if compressed else file
            try:
                head = _extract_head(stream)
                error = "the header does not end" if head is None else None
                while compressed and not error and stream.read(HEAD_BYTES):
                    pass
            except (gzip.BadGzipFile, EOFError, zlib.error):
                head, error = None, "cannot be unpacked"
        yield object_key, size, modified, compressed, head or b"", error

    def record_starts(
        self, object_key: str, size: int, start: int, end: int
    ) -> Iterator[tuple]:
        """Scan the lines that begin in a block for record boundaries, assuming a start outside or inside quotes.

        For both cases, the row holds the offset of the first record and whether the last line ends inside quotes.
        Its final field is whether the block contains a quote that would close an open field.
        """
        with self._open(object_key, size) as file:
            file.seek(start - 1)
            partial_line, newline, lines = file.read(end - start + 1).partition(b"\n")
            if lines and not lines.endswith(b"\n"):
                lines += _read_rest_of_line(file)
        first_line_offset = start - 1 + len(partial_line + newline)
        tail_match = _REST_OF_RECORD.match(lines)
        yield (
            object_key,
            start,
            first_line_offset if lines else None,
            first_line_offset + tail_match.end() if tail_match else None,
            _WHOLE_RECORDS.match(lines).end() < len(lines),
            not tail_match
            or _WHOLE_RECORDS.match(lines, tail_match.end()).end() < len(lines),
            bool(_CLOSING_QUOTE.match(lines)),
        )

    def pieces(
        self,
        object_key: str,
        size: int,
        compressed: bool,
        head: bytes,
        start: int,
        end: int,
        piece_bytes: int,
        **extra,
    ) -> Iterator[tuple]:
        """Yield a byte range of an uncompressed file, or a whole gzip file in chunks, prepending the header to each."""
        with self._open(object_key, size) as file:
            if not compressed:
                yield object_key, compressed, *extra.values(), start, head + file.read_at(
                    end - start, start
                )
                return
            stream, buffer, more = gzip.GzipFile(fileobj=file, mode="rb"), b"", True
            stream.read(len(head))
            while more:
                more = stream.read(read_size := max(piece_bytes, len(buffer)))
                buffer, more = buffer + more, len(more) == read_size
                split_at = _WHOLE_RECORDS.match(buffer).end() if more else len(buffer)
                if split_at or not more:
                    yield object_key, compressed, *extra.values(), start, head + buffer[
                        :split_at
                    ]
                    start, buffer = start + split_at, buffer[split_at:]

    def rewrite(self, parts: Iterable[dict], drafts: str) -> Iterator[tuple]:
        """Write the `text` of each file's consecutive parts to a staging file, and yield the input row for `commit`."""
        self._system.create_dir(self._base + drafts)
        for (object_key, compressed), file_parts in groupby(
            parts, itemgetter("object_key", "compressed")
        ):
            staging_path = f"{self._base}{drafts}/{uuid.uuid4().hex}"
            with self._system.open_output_stream(
                staging_path, "gzip" if compressed else None, HEAD_BYTES
            ) as file:
                for part in file_parts:
                    file.write(part["text"])
            yield object_key, staging_path, self._system.get_file_info(
                staging_path
            ).size

    def commit(self, object_key: str, draft: str, size: int) -> Iterator[tuple]:
        """Atomically replace the object with its staging file, unless an earlier task attempt already did."""
        if self._system.get_file_info(draft).is_file:
            self._system.move(draft, self._base + object_key)
        elif self._system.get_file_info(self._base + object_key).size != size:
            raise OSError(f"the draft of {object_key} is gone; run the job again")
        yield (object_key,)

    def _entries(self, dir_key: str) -> Iterator[tuple]:
        """List a directory. Local listings are paginated; Arrow can only list a remote directory in a single call."""
        dir_path = (self._base + dir_key).rstrip("/")
        if self._system.get_file_info(dir_path).type != fs.FileType.Directory:
            return
        if self._system.type_name != "local":
            yield from map(
                self._entry, self._system.get_file_info(fs.FileSelector(dir_path))
            )
            return
        with os.scandir(dir_path) as dir_entries:
            for page in batched(dir_entries, 1000):
                file_infos = self._system.get_file_info([entry.path for entry in page])
                yield from (
                    self._entry(info)
                    for info in file_infos
                    if info.type != fs.FileType.NotFound
                )

    def _entry(self, info: fs.FileInfo) -> tuple:
        object_key = info.path.removeprefix(self._base)
        return (
            (object_key, info.size, info.mtime_ns // 1000)
            if info.is_file
            else (object_key, None, None)
        )

    def _open(self, object_key: str, size: int) -> pa.NativeFile:
        file = self._system.open_input_file(self._base + object_key)
        if file.size() != size:
            file.close()
            raise OSError(
                f"{object_key} was written again after it had been listed; run the job again"
            )
        return file


def _extract_head(stream: BinaryIO) -> bytes | None:
    """The text through the header, or all of it if it has no record; None if the header does not end."""
    data = b""
    while len(data) < HEAD_BYTES:
        chunk = stream.read(
            min(max(_FIRST_READ_BYTES, len(data)), HEAD_BYTES - len(data))
        )
        data += chunk
        if header_match := _HEAD.match(data if chunk else data + b"\n"):
            return data[: header_match.end()]
        if not chunk:
            return None if b'"' in data else data
    return None


def _read_rest_of_line(file: BinaryIO) -> bytes:
    chunks = [file.read(_FIRST_READ_BYTES)]
    while chunks[-1] and b"\n" not in chunks[-1]:
        chunks.append(file.read(2 * len(chunks[-1])))
    return b"".join(chunks).partition(b"\n")[0] + b"\n"


def _batch_requests(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch rows by request count and estimated response size, since a batch's responses are all held in memory."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += (
            row["size"] * _GZIP_RATIO
            if row.get("compressed")
            else row.get("end", 0) - row.get("start", 0)
        )
        if len(batch) == _MAX_CONCURRENT_REQUESTS or batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _DECODE_BATCH_ROWS):
            yield from batch.slice(offset, _DECODE_BATCH_ROWS).to_pylist()


def for_each_row(
    method: Callable[..., Iterator[tuple]],
) -> Callable[[StoreFiles, Iterable[dict]], Iterator[tuple]]:
    """Wrap a method to call it with each row's columns, prefetching the first result of several calls concurrently."""

    def run(store: StoreFiles, rows: Iterable[dict]) -> Iterator[tuple]:
        def prefetch(row: dict) -> Iterator[tuple]:
            results = method(store, **row)
            return chain(list(islice(results, 1)), results)

        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for batch in _batch_requests(rows):
                yield from chain.from_iterable(pool.map(prefetch, batch))

    return run


def make_arrow_mapper(
    root: str,
    func: Callable[[StoreFiles, Iterable[dict]], Iterator[tuple]],
    schema: pa.Schema,
) -> Callable:
    """Build a `mapInArrow` function that emits the rows from `func` in record batches of bounded size."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(StoreFiles(root), _decode_batches(batches)):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return run


# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
