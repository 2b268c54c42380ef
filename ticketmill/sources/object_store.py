"""List and read CSV files in an object store in parallel, with no restrictions on file names.

A file's *entry* holds its `object_key` relative to the root, its `size` and its `modified` time (in microseconds). A
*listing* adds the `compressed` flag, `head` (the text up to the end of the first record), the `header` parsed from
it, and any `problem` that makes the file unreadable. Files are read as *chunks*: `object_key`, `compressed`, `start`
(which orders a file's chunks) and `content` (the header followed by complete records).
"""

import math
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.functions import csv_text
from ticketmill.functions.object_keys import RAW_PREFIX, in_zone
from ticketmill.schema import no_rows
from ticketmill.sources import paths
from ticketmill.sources.store_files import (
    GZIP_MAGIC,
    HEAD_BYTES,
    StoreFiles,
    for_each_row,
    make_arrow_mapper,
)
from ticketmill.workspace import stage

# Target chunk size when splitting large files, and target total bytes read per task.
PIECE_BYTES = 8 << 20
TASK_BYTES = 128 << 20

# Directories down to this depth, such as years and months, are listed in parallel by separate tasks.
_SHARED_LEVELS = 2

_ENTRY_SCHEMA = "object_key string, size long, modified long"
_STAGED_FILE_SCHEMA = "object_key string, draft string, size long"
_BLOCK_SCHEMA = (
    "object_key string, start long, if_outside long, if_inside long, "
    "opens boolean, stays_open boolean, can_close boolean"
)


def list_objects(spark: SparkSession, root: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the listing of all files whose key starts with the prefix."""
    return with_heads(list_entries(spark, root, prefix), root)


def list_entries(spark: SparkSession, root: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the entries of all files whose key starts with the prefix, without opening any file."""
    base_dir = F.lit(prefix.rpartition("/")[0]).alias("object_key")
    entries = (
        spark.range(1, numPartitions=1)
        .select(base_dir)
        .to(StructType.fromDDL(_ENTRY_SCHEMA))
    )
    for _ in range(_SHARED_LEVELS):
        entries = _repartition_for_io(
            _map_rows(entries, root, StoreFiles.opened, _ENTRY_SCHEMA).where(
                in_zone(prefix)
            ),
            "object_key",
        )
    return _map_rows(entries, root, StoreFiles.files_below, _ENTRY_SCHEMA)


def visible_files(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Return the entry and `content` of each file at or under `path` that is visible to Spark's built-in sources."""
    return spark.read.load(
        paths.escape_glob(path), "binaryFile", recursiveFileLookup=True
    ).select(
        F.substr(
            "path", F.lit(len(paths.join(paths.qualified(spark, root), "")) + 1)
        ).alias("object_key"),
        F.col("length").alias("size"),
        F.unix_micros("modificationTime").alias("modified"),
        "content",
    )


def find_entries(keys: DataFrame, root: str) -> DataFrame:
    """Return the entries of the files named in `object_key`, skipping keys that have no file."""
    return _map_rows(
        _repartition_for_io(keys.select("object_key").distinct(), "object_key"),
        root,
        StoreFiles.find,
        _ENTRY_SCHEMA,
    )


def with_heads(entries: DataFrame, root: str) -> DataFrame:
    """Build the listing for the entries and materialize it, so that all steps of a job see the same files."""
    output_ddl = f"{_ENTRY_SCHEMA}, compressed boolean, head binary, problem string"
    repartitioned = _repartition_for_io(
        entries.select("object_key", "size", "modified"), "object_key"
    )
    listing = _map_rows(repartitioned, root, StoreFiles.head, output_ddl)
    return stage(
        listing.withColumn("header", csv_text.header(F.col("head").cast("string")))
    ).rows


def read_zone(
    listing: DataFrame,
    root: str,
    prefix: str,
    filter_files: Callable[[DataFrame], DataFrame],
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Read, as chunks, the files under the prefix that `filter_files` selects by `header` from the full listing.

    Spark's `binaryFile` source reads small uncompressed files. Only large or compressed files, and those that
    Spark skips, go through Python. Both paths produce the same records.
    """
    spark = listing.sparkSession
    zone_dir = paths.join(root, prefix.rpartition("/")[0])
    if not paths.exists(spark, zone_dir):
        return read_objects(filter_files(listing), root, piece_bytes=piece_bytes)
    # Hadoop cannot open a local file with a colon in its name.
    can_open = (F.col("size") <= piece_bytes) & ~F.col("_metadata.file_name").contains(
        ":"
    )
    single_chunk_cols = {"compressed": F.lit(False), "start": F.lit(0).cast("long")}
    files = (
        visible_files(spark, root, zone_dir)
        .where(can_open)
        .drop("modified")
        .withColumns(single_chunk_cols)
    )
    fallback_files = filter_files(listing).join(
        files.drop("content"), ["object_key", "size", "compressed"], "left_anti"
    )

    content = F.col("content")
    head_text = (
        F.concat(content.substr(1, HEAD_BYTES), F.lit(b"\n"))
        .substr(1, HEAD_BYTES)
        .cast("string")
    )
    is_uncompressed = content.substr(1, len(GZIP_MAGIC)) != GZIP_MAGIC
    native_files = files.where(
        in_zone(prefix) & is_uncompressed & head_text.rlike(csv_text.THROUGH_HEADER)
    )
    native_files = native_files.withColumns(
        {"content": content.cast("string"), "header": csv_text.header(head_text)}
    )
    fallback_chunks = read_objects(
        stage(fallback_files).rows, root, piece_bytes=piece_bytes
    )
    return fallback_chunks.unionByName(
        filter_files(native_files).drop("size", "header")
    )


def read_objects(
    listing: DataFrame,
    root: str,
    passthrough_cols: Sequence[str] = (),
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Read the listed files as chunks for `csv_records`, keeping `passthrough_cols` and skipping unreadable files.

    An uncompressed file larger than `piece_bytes` is split at record boundaries and read in parallel. A compressed
    file isn't splittable, so a single task decompresses it and emits it chunk by chunk. Splitting never alters a
    record, regardless of quoting.
    """
    listing = listing.where(F.isnull("problem"))
    total_size, max_size = listing.agg(F.sum("size"), F.max("size")).first()
    ddl_prefix = f"{listing.select('object_key', 'compressed', *passthrough_cols).schema.toNullable().toDDL()}, start long, content"
    if total_size is None:
        return no_rows(listing.sparkSession, StructType.fromDDL(f"{ddl_prefix} string"))
    should_split = (F.col("size") > piece_bytes) & ~F.col("compressed")
    tasks = math.ceil(total_size / TASK_BYTES)
    ranges = listing.where(~should_split).withColumns(
        {"start": F.length("head").cast("long"), "end": F.col("size")}
    )
    if max_size > piece_bytes:
        ranges = ranges.unionByName(
            _split_at_record_boundaries(
                listing.where(should_split), root, piece_bytes, tasks
            )
        )
    ranges = ranges.select(
        "object_key",
        "size",
        "compressed",
        "head",
        "start",
        "end",
        F.lit(piece_bytes).alias("piece_bytes"),
        *passthrough_cols,
    )
    chunks = _map_rows(
        _repartition_for_io(ranges, "object_key", "start", tasks=tasks),
        root,
        StoreFiles.pieces,
        f"{ddl_prefix} binary",
    )
    return chunks.withColumn("content", F.col("content").cast("string"))


def rewrite_objects(
    parts: DataFrame, order: Sequence[str], root: str, drafts: str
) -> None:
    """Overwrite each `object_key` with the binary `text` of its parts, compressing it if `compressed` is set.

    No file changes until all new contents are staged, so `parts` can safely read from the files being rewritten,
    even if a task is retried.

    Args:
        drafts: A staging directory under the root, outside the raw zone, with room for the new contents. Each call
            creates a subdirectory there and deletes it on exit.
    """
    staging_dir = paths.join(drafts, uuid.uuid4().hex)
    fs, staging_path = paths.get_fs_and_path(
        parts.sparkSession, paths.join(root, staging_dir)
    )
    sorted_parts = _repartition_for_io(parts, "object_key").sortWithinPartitions(
        "object_key", *order
    )
    try:
        staged_files = stage(
            _map_partitions(
                sorted_parts,
                root,
                partial(StoreFiles.rewrite, drafts=staging_dir),
                _STAGED_FILE_SCHEMA,
            )
        ).rows
        _map_rows(
            staged_files, root, StoreFiles.commit, "object_key string"
        ).write.save(format="noop", mode="overwrite")
    finally:
        fs.delete(staging_path, True)


def _split_at_record_boundaries(
    listing: DataFrame, root: str, piece_bytes: int, tasks: int
) -> DataFrame:
    """Compute byte ranges aligned to record boundaries, without scanning any file sequentially.

    A line break ends a record unless it is inside quotes, which depends on all preceding text. Each block is
    therefore scanned for both initial quote states. A block either ends in the same state for both, or propagates
    its initial state, possibly toggled. The actual state is derived from the last block of the first kind and the
    number of toggles since.
    """
    start = F.col("start")
    data_start = F.length("head").cast("long")
    block_starts = F.explode(
        F.sequence(
            data_start, F.greatest(F.col("size") - 1, data_start), F.lit(piece_bytes)
        )
    )
    blocks = listing.select("object_key", "size", block_starts.alias("start"))
    blocks = blocks.withColumn("end", F.least(start + piece_bytes, "size"))
    scanned = _map_rows(
        _repartition_for_io(blocks, "object_key", "start", tasks=tasks),
        root,
        StoreFiles.record_starts,
        _BLOCK_SCHEMA,
    )

    file_window = Window.partitionBy("object_key").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = F.col("opens")
    toggle_count = F.col("reversals")
    scanned = scanned.withColumn(
        "reversals",
        F.count_if(opens_quote & ~F.col("stays_open")).over(preceding_window),
    )
    last_known_state = F.last(
        F.when(
            opens_quote == F.col("stays_open"), opens_quote.cast("int") + toggle_count
        ),
        True,
    ).over(preceding_window)
    # An unterminated quote is treated as literal text.
    has_closing_quote = F.max("can_close").over(
        Window.partitionBy("object_key").orderBy(F.desc("start"))
    )
    in_quotes = (
        (F.zeroifnull(last_known_state) + toggle_count) % 2 == 1
    ) & has_closing_quote
    boundary = F.when(F.row_number().over(file_window) == 1, start).when(
        in_quotes, F.col("if_inside")
    )
    boundaries = scanned.select(
        "object_key", boundary.otherwise(F.col("if_outside")).alias("start")
    ).dropna()
    ranges = boundaries.join(listing, "object_key").withColumn(
        "start", F.least(start, "size")
    )
    return ranges.withColumn(
        "end", F.coalesce(F.lead("start").over(file_window), "size")
    )


def _repartition_for_io(
    rows: DataFrame, *partition_cols: str, tasks: int = 0
) -> DataFrame:
    """Distribute rows that each trigger file I/O across tasks. They are so small that Spark would coalesce them.

    Spark optimizes away a repartition on the same columns as an earlier shuffle, so this partitions by their hash.
    """
    return rows.repartition(
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism),
        F.xxhash64(*partition_cols),
    )


def _map_rows(
    rows: DataFrame, root: str, row_func: Callable, output_ddl: str
) -> DataFrame:
    return _map_partitions(rows, root, for_each_row(row_func), output_ddl)


def _map_partitions(
    rows: DataFrame, root: str, partition_func: Callable, output_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(output_ddl)
    return rows.mapInArrow(
        make_arrow_mapper(
            paths.qualified(rows.sparkSession, root),
            partition_func,
            to_arrow_schema(schema),
        ),
        schema,
    )
