"""Connect similar members within each group without emitting all pairs or processing a large group in one task.

Groups are split into blocks of bounded size. A task compares a tile of one or two blocks as matrices and emits only
a spanning forest of the matches. In a multi-block group, each block is first compared with the group's most central
member, the hub. Members connected to the hub are *settled* and need not be compared with one another, so a large
group of near-duplicates takes linear work. Comparisons between *passive* members, which the caller knows to be
mutually dissimilar, can also be skipped. All other block pairs are compared, so connectivity is preserved.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.relations import DOCUMENT_KEY
from ticketmill.llm.tasks import Batches, ColumnValues, map_batches
from ticketmill.operators.skew import get_shuffle_partitions
from ticketmill.workspace import stage

# Takes a tile's payloads and its left and right slices; returns a boolean similarity matrix (left x right).
SimilarityFn = Callable[[pa.Array, slice, slice], np.ndarray]

_BLOCK_BYTES = 1 << 20
_TILE_KEY = "group", "first", "second"
_HUB, _LEFT, _RIGHT = range(3)

# Member kinds, in block numbering order.
_KINDS = _OPEN, _PASSIVE, _SETTLED, _PASSIVE_SETTLED = range(4)


def spanning_links(
    members_df: DataFrame, similarity_fn: SimilarityFn, block_members: int
) -> DataFrame:
    """Return edges `(a, b)` that form the same connected components as all similar pairs within each group.

    Args:
        members_df: Rows with `group` (long), the member key `doc`, its `payload`, a `passive` flag, and the
            `centrality` used to select hubs. Pairs of passive members may be skipped.
        block_members: Approximate number of members per block. Blocks hold fewer if their payloads exceed 1 MiB.
    """
    load = F.greatest(
        F.lit(1 / block_members), F.octet_length("payload") / _BLOCK_BYTES
    )
    members_df = stage(members_df.withColumn("load", F.least(load, F.lit(1.0)))).rows
    hub = F.max(F.struct(~F.col("passive"), "centrality", "doc"))["doc"].alias("hub")
    large_groups_df = stage(
        members_df.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("blocks"), hub)
        .where("blocks > 1")
    ).rows

    own_tile = F.array(_tile_struct(_block(F.col("blocks")), F.lit(0), _LEFT))
    all_tiles = F.transform(
        _index_range(F.lit(0), F.col("blocks")),
        lambda block: _tile_struct(block, F.lit(0), _HUB),
    )
    hub_tiles = F.when(
        F.col("doc") == F.col("hub"), F.concat(own_tile, all_tiles)
    ).otherwise(own_tile)
    hub_links_df = stage(
        _links_in_tiles(
            members_df.join(large_groups_df, "group"), hub_tiles, similarity_fn
        ).where("to_hub")
    ).rows

    settled_df = hub_links_df.select(
        "group", F.col("b").alias("doc"), F.lit(_SETTLED).alias("kind")
    ).distinct()
    member_kind = (
        F.coalesce("kind", F.lit(_OPEN)) + F.col("passive").cast("int") * _PASSIVE
    )
    labeled_df = members_df.join(settled_df, ["group", "doc"], "left").withColumn(
        "kind", member_kind
    )
    block_counts = (
        F.ceil(F.sum(F.col("load") * (F.col("kind") == kind).cast("int")))
        for kind in _KINDS
    )
    offsets = F.array(*accumulate(block_counts, initial=F.lit(0))).alias("borders")
    offsets_df = stage(
        labeled_df.join(large_groups_df, "group", "left_semi")
        .groupBy("group")
        .agg(offsets)
    ).rows
    tiles = F.when(
        F.isnull("borders"), F.array(_tile_struct(F.lit(0), F.lit(0), _LEFT))
    ).otherwise(_remaining_tiles())
    return (
        _links_in_tiles(
            labeled_df.join(offsets_df, "group", "left"), tiles, similarity_fn
        )
        .unionByName(hub_links_df)
        .select("a", "b")
    )


def _remaining_tiles() -> Column:
    """Return a member's tiles after the hub pass, based on its `kind` and the per-kind block offsets in `borders`.

    An open block is the left side of a tile with itself and with every later block. A passive block is the left side
    of a tile with every settled, non-passive block.
    """
    kind, offsets = F.col("kind"), F.col("borders")
    own_block = offsets[kind] + _block(offsets[kind + 1] - offsets[kind])
    left_end = (
        F.when(kind == _OPEN, own_block)
        .when(kind == _SETTLED, offsets[_SETTLED])
        .otherwise(offsets[_PASSIVE])
    )
    right_blocks = (
        F.when(kind == _OPEN, _index_range(own_block, offsets[len(_KINDS)]))
        .when(
            kind == _PASSIVE, _index_range(offsets[_SETTLED], offsets[_PASSIVE_SETTLED])
        )
        .otherwise(F.array())
    )
    return F.concat(
        F.transform(
            _index_range(F.lit(0), left_end),
            lambda block: _tile_struct(block, own_block, _RIGHT),
        ),
        F.transform(right_blocks, lambda block: _tile_struct(own_block, block, _LEFT)),
    )


def _links_in_tiles(
    members_df: DataFrame, tiles: Column, similarity_fn: SimilarityFn
) -> DataFrame:
    """Link each member `b` to the first member `a` of its connected component within each tile."""

    def compute_links(batches: Batches) -> Iterator[ColumnValues]:
        for batch, tile_offsets in _align_batches_to_tiles(batches):
            sides = batch["side"].to_numpy()
            docs = batch["doc"]
            payloads = batch["payload"]
            roots = np.arange(len(batch))
            for start, end in pairwise([*tile_offsets, len(batch)]):
                size = end - start
                left_count = np.count_nonzero(sides[start:end] != _RIGHT)
                if left_count and size > 1:
                    right = slice(left_count if left_count < size else 0, size)
                    left_idx, right_idx = np.nonzero(
                        similarity_fn(payloads[start:end], slice(0, left_count), right)
                    )
                    roots[start:end] = start + _label_components(
                        size, left_idx, right_idx + right.start
                    )
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield batch["group"].take(linked), docs.take(roots[linked]), docs.take(
                linked
            ), sides[roots[linked]] == _HUB

    tiled_df = members_df.select("group", "doc", "payload", F.inline(tiles))
    # Comparisons are far more expensive than the data size suggests, so Spark must not coalesce these partitions.
    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(members_df.sparkSession), *_TILE_KEY
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_TILE_KEY, "side", "doc")
    return map_batches(
        sorted_df,
        compute_links,
        f"group long, a {DOCUMENT_KEY}, b {DOCUMENT_KEY}, to_hub boolean",
    )


def _align_batches_to_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile spans batches, yielding each batch with its tile start offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = np.array([batch[name].to_numpy() for name in _TILE_KEY])
        *tile_offsets, last_offset = (
            0,
            *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist(),
        )
        pending = [batch[last_offset:]]
        yield batch[:last_offset], tile_offsets
    for batch in pending:
        yield batch, [0]


def _label_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the smallest node index in its connected component."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc"), num_blocks)


def _index_range(start: Column, end: Column) -> Column:
    """Return an array of indices from `start` (inclusive) to `end` (exclusive)."""
    return F.slice(F.sequence(start.cast("long"), end), 1, (end - start).cast("int"))


def _tile_struct(first: Column, second: Column, side: int) -> Column:
    return F.struct(
        first.alias("first"), second.alias("second"), F.lit(side).alias("side")
    )
