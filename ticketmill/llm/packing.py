"""Bin packing of documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece, and a subset-sum search finds the best fill for the rest. Pieces
of equal length are interchangeable, so the search runs on the length histogram, which has at most `capacity` rows for
any corpus, and each packing pattern is reused while enough pieces remain. Spark then ranks the pieces within each
length and assigns them to sequences. Packing is global and does not depend on how the corpus is partitioned.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.llm.arrays import RaggedArray, expand_counts
from ticketmill.llm.relations import text_or_empty, unpack_row
from ticketmill.llm.tasks import Batches, ColumnValues, map_batches
from ticketmill.llm.tokenizing import Vocabulary
from ticketmill.workspace import stage

# Pieces of each length are ranked in this many independent shards, because lengths can be heavily skewed.
_NUM_SHARDS = 512

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split only the documents longer than `capacity` tokens.

    All pieces except a document's first are full. Null or empty text yields only `end_id`. Every row produces its own
    pieces, even if its `doc_id` is null or duplicated. Other columns are not read, and empty input produces no pieces.

    Returns:
        `doc_id`; `piece`, a zero-based index; `start`, the token offset in the document; `length`; and `ids`, as
        little-endian unsigned 32-bit integers.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[ColumnValues]:
        for batch, token_ids in vocabulary.encode(batches, end_id):
            piece_counts = -(-token_ids.lengths // capacity)
            rows, piece_indices = expand_counts(piece_counts)
            ends = (
                token_ids.lengths[rows]
                - (piece_counts[rows] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            token_bytes = RaggedArray.of_lengths(token_ids.values, lengths).to_binary()
            yield batch["doc_id"].take(
                rows
            ), piece_indices, ends - lengths, lengths, token_bytes

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence, which is filled contiguously from 0.

    `pieces` requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Pieces of equal length are assigned in an
    order that depends only on `doc_id` and `piece`, and duplicate rows each get a slot. Empty input produces no rows.
    Other columns pass through and are shuffled once, so drop `ids` first if only the layout is needed.
    """
    shard = F.pmod(F.xxhash64("doc_id", "piece"), _NUM_SHARDS).alias("shard")
    sharded = stage(
        pieces.select(F.struct("*").alias("row"), F.col("length").cast("long"), shard)
    ).rows
    shard_counts = stage(sharded.groupBy("length", "shard").count()).rows
    histogram = dict(
        shard_counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = shard_counts.select(
        "length", "shard", (cumulative_count - F.col("count")).alias("before")
    )
    rank_in_shard = (
        F.row_number().over(
            Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", F.col("before") + rank_in_shard
    )

    rank_ranges = F.broadcast(
        pieces.sparkSession.createDataFrame(_plan_rank_ranges(histogram, capacity))
    )
    assigned = ranked.join(rank_ranges, "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    return unpack_row(assigned, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, total `length`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) that cover the histogram, each with its number of sequences.

    Every pattern at least halves the remaining count of one of its lengths, so there are at most 64 per length.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        max_length = next(iter(remaining))
        pattern = find_best_fill(
            remaining | {max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def find_best_fill(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Select the pieces with the largest total length within `capacity`, preferring lengths earlier in `histogram`.

    Solves subset sum with a bitset: bit `n` of `reachable` is set if a subset of the pieces so far totals `n` tokens.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length, count in histogram.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    pattern = Counter()
    remaining_tokens = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_tokens & 1:
            pattern[length] += 1
            remaining_tokens -= length
    return pattern


def _plan_rank_ranges(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan as rank ranges per length, each assigning `per_sequence` pieces to consecutive sequences."""
    rank_ranges = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank_ranges.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_sequences,
                    first_sequence,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return pa.table(
        [*np.array(rank_ranges, np.int64).reshape(-1, len(_RUN_COLUMNS)).T],
        names=_RUN_COLUMNS,
    )
