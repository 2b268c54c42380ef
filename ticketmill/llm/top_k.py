"""Exact top-k search by inner product, using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into slices, and a score is the sum of one partial score per slice. Each partition of the
vectors therefore has a local score list per query and slice, and emits as few of those entries as possible:

1. Each list emits its top k entries. The k-th highest full score among them is a cutoff that results must reach.
2. The cutoff is broadcast. A vector can reach it only if some partial score is at least `cutoff / slices`, so the
   lists emit only those entries. Omitted entries are below that threshold, which gives every score an upper bound.
3. Vectors emitted by every slice raise the cutoff. The rest are scored exactly if their upper bound still reaches it.

Partial scores can be negative, so a missing one has no useful lower bound. The first phase therefore computes full
scores for its few entries, whereas the published algorithm treats missing partial scores as 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.llm.arrays import expand_counts
from ticketmill.llm.relations import collect_in_blocks
from ticketmill.llm.tasks import Batches, ColumnValues, map_batches
from ticketmill.workspace import stage, stage_result

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

# Below this squared norm, no score, bound or cutoff overflows a long.
_MAX_SQUARED_NORM = 2.0**61
_NO_CUTOFF = -(1 << 62)

# Number of vectors scored against a query block at a time.
_TILE_ROWS = 256


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component of `embedding` to `floor(scale * x)`.

    Rows with a null id are dropped. So are vectors that are null, contain a null or non-finite component, or have a
    norm so large (above 1.5 billion after scaling) that their scores could overflow a long.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_embeddings = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    slices: int = 2,
    query_block_size: int = 4096,
) -> DataFrame:
    """Return the `k` vectors with the highest inner product for each query, or all vectors if there are fewer.

    Both inputs have the schema returned by `quantize`. A query never matches the vector with its own id, and ties are
    broken by the smaller id. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    Other columns are ignored. The result is empty if either input is empty.

    Args:
        query_block_size: Maximum number of queries to broadcast and search at a time.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and `score`.
    """
    spark = vectors.sparkSession
    # Duplicate vectors tie, so only the first k can match. Keep one extra in case one has the query's own id.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    staged_candidates = stage(
        _deduplicate_by_id(vectors)
        .withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= k + 1)
    )
    candidates = staged_candidates.rows.drop("copy_no")
    result_paths = [
        stage_result(spark, partial(_search_block, candidates, block, k, slices)).folder
        for block in collect_in_blocks(
            _deduplicate_by_id(queries), F.lit(1), query_block_size
        )
    ]
    return spark.read.schema(RESULT_SCHEMA).parquet(*result_paths)


@dataclass(frozen=True)
class _QueryBlock:
    ids: np.ndarray
    matrix: np.ndarray
    slices: int

    def local_lists(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the ids, matrix and partial scores (indexed by slice, query and vector) of each tile of vectors."""
        for batch in batches:
            for start in range(0, len(batch), _TILE_ROWS):
                tile = batch[start : start + _TILE_ROWS]
                matrix = _as_matrix(tile["vector"], self.matrix.shape[1])
                pairs = zip(self.parts(self.matrix), self.parts(matrix))
                yield tile["vec_id"].to_numpy(), matrix, np.stack(
                    [_exact_products(*pair) for pair in pairs]
                )

    def parts(self, matrix: np.ndarray) -> list[np.ndarray]:
        return np.array_split(matrix, self.slices, axis=1)

    def part_lengths(self, matrix: np.ndarray) -> np.ndarray:
        return np.stack([np.linalg.norm(part, axis=1) for part in self.parts(matrix)])


def _search_block(
    candidates: DataFrame, block: pa.Table, k: int, slices: int
) -> DataFrame:
    spark = candidates.sparkSession
    query_vectors = block["vector"].combine_chunks()
    matrix = _as_matrix(
        query_vectors, pc.max(pc.list_value_length(query_vectors)).as_py()
    )
    queries = spark.sparkContext.broadcast(
        _QueryBlock(block["vec_id"].to_numpy(), matrix, slices)
    )

    top_k = stage(_top_k_per_query(_local_top_k(candidates, queries, k), k)).rows
    kth_by_query = {
        row.query_id: (row.score, row.vec_id)
        for row in top_k.where(F.col("rank") == k).collect()
    }
    cutoffs = np.array(
        [
            kth_by_query.get(query_id, (_NO_CUTOFF, 0))
            for query_id in block["vec_id"].to_pylist()
        ]
    )
    entries = stage(
        _entries_above(candidates, queries, spark.sparkContext.broadcast(cutoffs))
    ).rows

    fully_scored = entries.where("complete").select(
        "query_id", "vec_id", F.col("bound").alias("score")
    )
    top_k = stage(
        _top_k_per_query(top_k.drop("rank").unionByName(fully_scored), k)
    ).rows
    updated_cutoffs = F.broadcast(
        top_k.where(F.col("rank") == k).select(
            "query_id", F.col("score").alias("cutoff")
        )
    )
    partially_scored = (
        entries.where("NOT complete")
        .join(updated_cutoffs, "query_id")
        .where("bound >= cutoff")
    )
    query_lookup = F.broadcast(
        spark.createDataFrame(block.rename_columns(["query_id", "query"]))
    )
    inner_product = F.expr(
        "aggregate(zip_with(query, vector, (a, b) -> coalesce(a * b, 0)), 0L, (sum, x) -> sum + x)"
    )
    pairs = partially_scored.join(candidates, "vec_id").join(query_lookup, "query_id")
    return _top_k_per_query(
        top_k.drop("rank").unionByName(
            pairs.select("query_id", "vec_id", inner_product.alias("score"))
        ),
        k,
    )


def _local_top_k(candidates: DataFrame, queries: Broadcast, k: int) -> DataFrame:
    """Return the top `k + 1` entries of each local list with full scores. The extra entry allows for a self-match."""

    def scan_partition(batches: Batches) -> Iterator[ColumnValues]:
        query_ids = queries.value.ids
        top_entries = np.zeros((3, queries.value.slices, len(query_ids), 0), np.int64)
        for vec_ids, _, scores in queries.value.local_lists(batches):
            indices = _top_k_indices(scores, k + 1)
            full_scores = sum(
                np.take_along_axis(slice_scores[None], indices, 2)
                for slice_scores in scores
            )
            top_entries = np.concatenate(
                [
                    top_entries,
                    [
                        np.take_along_axis(scores, indices, 2),
                        vec_ids[indices],
                        full_scores,
                    ],
                ],
                axis=3,
            )
            top_entries = np.take_along_axis(
                top_entries, _top_k_indices(top_entries[0], k + 1)[None], 3
            )
        _, vec_ids, full_scores = top_entries
        yield np.broadcast_to(
            query_ids[:, None], full_scores.shape
        ).ravel(), vec_ids.ravel(), full_scores.ravel()

    return map_batches(
        candidates, scan_partition, "query_id long, vec_id long, score long"
    ).where("query_id != vec_id")


def _entries_above(
    candidates: DataFrame, queries: Broadcast, cutoffs: Broadcast
) -> DataFrame:
    """Return candidates that meet the threshold in some slice, with a score upper `bound`, exact if `complete`."""

    def scan_partition(batches: Batches) -> Iterator[ColumnValues]:
        query_block = queries.value
        cutoff, kth_id = cutoffs.value.T[:, :, None]
        query_norms = query_block.part_lengths(query_block.matrix)
        for vec_ids, matrix, scores in query_block.local_lists(batches):
            # A larger id loses the tie-break, so it must beat the cutoff. Otherwise a zero query emits every vector.
            min_score = cutoff + (vec_ids > kth_id)
            threshold = -(-min_score // query_block.slices)
            rows, columns = np.nonzero((scores >= threshold).any(axis=0))
            partial_scores = scores[:, rows, columns]
            threshold = threshold[rows, columns]
            norm_bound = np.ceil(
                query_norms[:, rows]
                * query_block.part_lengths(matrix)[:, columns]
                * (1 + 1e-9)
            )
            meets_threshold = partial_scores >= threshold
            upper_bound = np.where(
                meets_threshold,
                partial_scores,
                np.minimum(threshold - 1, norm_bound.astype(np.int64)),
            ).sum(axis=0)
            mask = upper_bound >= min_score[rows, columns]
            yield query_block.ids[rows[mask]], vec_ids[columns[mask]], upper_bound[
                mask
            ], meets_threshold.all(axis=0)[mask]

    entries = map_batches(
        candidates,
        scan_partition,
        "query_id long, vec_id long, bound long, complete boolean",
    )
    return entries.where("query_id != vec_id")


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct vectors per query. Spark applies the limit within each task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        scored.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    rows, columns = expand_counts(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    in_bounds = columns < dimensions
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles (much faster than longs) when every sum stays below 2**53."""
    if (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
        < 1 << 53
    ):
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[-1])
    return np.argpartition(scores, -k, axis=-1)[..., -k:]
