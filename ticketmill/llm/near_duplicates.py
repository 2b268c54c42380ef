"""Near-duplicate document clustering using DartMinHash locality-sensitive hashing (LSH) and exact verification.

1. Compute each document's fingerprint and signature in one pass, storing a hash per band and a byte per coordinate.
2. Deduplicate documents with identical shingles, keeping the first as the representative.
3. Group documents that share a band, and connect those with similar signatures into candidate clusters.
4. Compare the texts in each candidate cluster exactly. The connected components are the final clusters.

Only signatures are shuffled once per band, and texts are compared only within a candidate cluster. Large groups
and candidate clusters are first pruned by `crowds`, then split into blocks by `group_links`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.llm.arrays import RaggedArray, combine_hashes
from ticketmill.llm.crowds import prune_candidate_groups
from ticketmill.llm.dart_minhash import (
    dart_signatures,
    hash_shingles,
    weighted_jaccard,
    weighted_sets,
)
from ticketmill.llm.group_links import SimilarityFn, spanning_links
from ticketmill.llm.relations import DOCUMENT_KEY, document_key, text_or_empty
from ticketmill.llm.tasks import Batches, ColumnValues, map_batches, slice_batches
from ticketmill.operators.graph import connected_components
from ticketmill.workspace import stage, stage_result

# Signature similarity may fall this many standard deviations below the threshold before a pair is discarded.
_ERROR_MARGIN = 4

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-10

# Memory used by a short text's darts, expressed as the equivalent bytes of input text.
_SIGNATURE_ROW_BYTES = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 2 in 10,000 for pairs at the threshold, and far lower above it.

    Attributes:
        threshold: Minimum weighted Jaccard similarity between two documents' shingles.
        shingle_words: Words per shingle. Case, punctuation and whitespace are ignored.
        bands: Bands per signature. Two documents must share at least one to be compared.
        band_size: Signature coordinates per band.
        block_members: Documents on each side of a block comparison in one task. Does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_members: int = 256

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    def signatures_agree(
        self, signatures: pa.Array, left: slice, right: slice
    ) -> np.ndarray:
        matrix = RaggedArray.of_bytes(signatures).values.reshape(len(signatures), -1)
        stddev = math.sqrt(self.threshold * (1 - self.threshold) * self.coordinates)
        match_counts = (
            (matrix[left, None] == matrix[None, right])
            .view(np.uint8)
            .sum(axis=2, dtype=np.uint16)
        )
        return (
            match_counts >= self.threshold * self.coordinates - _ERROR_MARGIN * stddev
        )

    def texts_agree(self, texts: pa.Array, left: slice, right: slice) -> np.ndarray:
        return (
            weighted_jaccard(hash_shingles(texts, self.shingle_words), left, right)
            >= self.threshold - _ROUNDING_TOLERANCE
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each input row's `doc_id`, its cluster as `class_id`, and a `keep` flag for the cluster's first document.

    A cluster is a connected component of matching documents, identified by its minimum `doc_id`. Full texts are
    compared and the threshold is inclusive. Texts shorter than a shingle match on identical words, and texts without
    words on identical text; null is treated as empty. Rows with the same id and text get the same result.
    Rows with a null id are excluded from matching: they have no cluster and are kept. Empty input produces no rows.
    """
    clusters = stage_result(
        docs.sparkSession, lambda: _find_cluster_roots(docs, config)
    ).rows
    return clusters.selectExpr(
        "doc.id AS doc_id", "root.id AS class_id", "doc <=> root AS keep"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, with all columns, deduplicated by non-null id and text."""
    duplicates = stage_result(
        docs.sparkSession,
        lambda: _find_cluster_roots(docs, config).where("doc != root").select("doc"),
    ).rows
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    canonical_docs = (
        rows.where("doc.id IS NOT NULL")
        .join(duplicates, "doc", "left_anti")
        .withColumn("copy_no", row_number)
    )
    return (
        canonical_docs.where("copy_no = 1")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _find_cluster_roots(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key as `doc` and the key of the first document in its cluster as `root`."""
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    signatures = stage(_compute_signatures(texts, config)).rows
    by_fingerprint = signatures.where("doc.id IS NOT NULL").groupBy("fingerprint")
    signature_aggs = (
        F.first(name).alias(name) for name in ("bands", "signature", "mass")
    )
    distinct_docs = stage(
        by_fingerprint.agg(
            F.min("doc").alias("doc"), *signature_aggs, F.count("*").alias("copies")
        )
    ).rows

    band_matches = stage(
        _band_groups(distinct_docs, config).join(
            distinct_docs.select("doc", "signature", "mass"), "doc"
        )
    ).rows
    candidates = stage(band_matches.join(texts, "doc").dropDuplicates(["doc"])).rows

    def find_components(
        members: DataFrame, payload_col: str, similarity_fn: SimilarityFn
    ) -> DataFrame:
        pruned = prune_candidate_groups(
            members,
            candidates,
            config.threshold,
            config.shingle_words,
            config.block_members,
        )
        with_payload = pruned.join(
            candidates.select("doc", F.col(payload_col).alias("payload"), "centrality"),
            "doc",
        )
        return connected_components(
            spanning_links(with_payload, similarity_fn, config.block_members)
        )

    candidate_clusters = find_components(
        candidates.select("doc", F.inline("groups")),
        "signature",
        config.signatures_agree,
    )
    candidate_members = candidate_clusters.select(
        F.xxhash64("root").alias("group"), F.col("node").alias("doc")
    )
    group_sizes = stage(
        candidate_members.groupBy("group").agg(F.count("*").alias("size"))
    ).rows
    clusters = find_components(
        stage(candidate_members.join(group_sizes, "group")).rows,
        "text",
        config.texts_agree,
    )

    clustered_docs = distinct_docs.join(
        clusters.withColumnRenamed("node", "doc"), "doc", "left"
    )
    root_lookup = clustered_docs.where("root IS NOT NULL OR copies > 1").selectExpr(
        "fingerprint", "coalesce(root, doc) AS root"
    )
    with_roots = signatures.join(stage(root_lookup).rows, "fingerprint", "left")
    return with_roots.selectExpr(
        "doc", "if(doc.id IS NULL, doc, coalesce(root, doc)) AS root"
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's `fingerprint`, band hashes (`bands`), binary `signature` and total weight (`mass`)."""

    def hash_documents(batches: Batches) -> Iterator[ColumnValues]:
        for batch in slice_batches(batches, "text", row_bytes=_SIGNATURE_ROW_BYTES):
            shingle_hashes = hash_shingles(batch["text"], config.shingle_words)
            shingle_sets, weights = weighted_sets(shingle_hashes)
            signatures = dart_signatures(shingle_sets, weights, config.coordinates)
            bands = (
                combine_hashes(signatures, np.arange(config.coordinates))
                .reshape(-1, config.band_size)
                .sum(axis=1)
            )
            yield (
                batch["doc"],
                [*map(xxhash.xxh3_128_digest, shingle_hashes.to_binary().to_pylist())],
                RaggedArray.of_lengths(
                    bands.view(np.int64), [config.bands] * len(batch)
                ).to_lists(),
                [*map(bytes, signatures.astype(np.uint8))],
                RaggedArray(weights, shingle_sets.bounds).sums(),
            )

    schema = f"doc {DOCUMENT_KEY}, fingerprint binary, bands array<long>, signature binary, mass double"
    return map_batches(texts, hash_documents, schema)


def _band_groups(distinct_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the LSH buckets each document shares with others as `groups`, and their total size as `centrality`.

    A group's id is a hash of its members, so identical buckets from different bands are compared only once.
    """
    bands = distinct_docs.select("doc", F.explode("bands").alias("band"))
    groups = bands.groupBy("band").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc")).alias("group")
    )
    band_matches = bands.join(stage(groups.where("size > 1")).rows, "band")
    doc_groups = F.collect_set(F.struct("group", "size")).alias("groups")
    return band_matches.groupBy("doc").agg(
        doc_groups, F.sum("size").alias("centrality")
    )
