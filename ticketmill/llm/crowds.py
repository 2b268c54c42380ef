"""Prune large candidate groups whose documents overlap but mostly fall below the similarity threshold.

Templated pages and loosely edited copies produce such groups, and comparing all their pairs takes quadratic time.
However, the mass (total shingle weight) that a document can share puts an upper bound on the mass of any match. A
document is dropped from a large group if that bound is below the group's minimum mass. It is also dropped if it needs
rare shingles to meet the minimum, and the few documents containing each of those shingles form a new group instead.

In a matching pair, the lower-mass document's bound is at least the other's mass, and therefore at least its own. A
document whose bound is below its own mass without rare shingles is *passive*: it need not be compared with other
passive documents in its large group. Every pair that can match still shares at least one group.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.dart_minhash import hash_shingles, weighted_sets
from ticketmill.llm.relations import DOCUMENT_KEY
from ticketmill.llm.tasks import Batches, ColumnValues, map_batches, slice_batches
from ticketmill.workspace import stage

# Allow for rounding error in the masses so that documents exactly at the threshold are not pruned.
_TOLERANCE_FACTOR = 1 + 1e-9


def prune_candidate_groups(
    members: DataFrame,
    docs: DataFrame,
    threshold: float,
    shingle_size: int,
    size_limit: int,
) -> DataFrame:
    """Return a row for each `group` in which a `doc` must be compared, with its `passive` flag for that group.

    Args:
        members: One row per `doc` and `group`, with the group's `size`.
        docs: The `text` of each `doc`, and the `mass` of its weighted shingles.
        size_limit: Groups above this size are pruned. A shingle is rare if it occurs in at most this many documents
            across all such groups.
    """
    large_groups = members.where(F.col("size") > size_limit)
    if large_groups.isEmpty():
        return _mark_active(members)
    large_groups = stage(
        large_groups.join(docs, "doc").select("group", "doc", "mass")
    ).rows
    rare_weights = stage(
        _rare_shingle_weights(
            docs.join(large_groups, "doc", "left_semi"), shingle_size, size_limit
        )
    ).rows
    rare_totals = rare_weights.groupBy("doc").agg(
        F.sum("weight").alias("rare"), F.expr("sum(if(size = 1, weight, 0)) AS own")
    )
    min_masses = stage(
        large_groups.groupBy("group").agg(F.min("mass").alias("lightest"))
    ).rows

    def can_match(target_mass_col: str, excluding: str) -> Column:
        shared_mass = F.col("mass") - F.zeroifnull(excluding)
        return shared_mass * (1 + 1 / threshold) * _TOLERANCE_FACTOR - F.col(
            "mass"
        ) >= F.col(target_mass_col)

    member_stats = large_groups.join(rare_totals, "doc", "left").join(
        min_masses, "group"
    )
    candidates = stage(member_stats.where(can_match("lightest", excluding="own"))).rows
    is_retained = can_match("lightest", excluding="rare")
    is_passive = ~can_match("mass", excluding="rare")
    docs_needing_rare = candidates.where(
        ~is_retained | (is_passive & can_match("mass", excluding="own"))
    )
    required_groups = rare_weights.where("size > 1").join(
        docs_needing_rare, "doc", "left_semi"
    )
    retained_members = candidates.where(is_retained).select(
        "group", "doc", is_passive.alias("passive")
    )
    small_groups = members.where(F.col("size") <= size_limit), rare_weights.join(
        required_groups, "group", "left_semi"
    )
    return reduce(DataFrame.union, map(_mark_active, small_groups), retained_members)


def _mark_active(members: DataFrame) -> DataFrame:
    return members.select("group", "doc", F.lit(False).alias("passive"))


def _rare_shingle_weights(
    docs: DataFrame, shingle_size: int, max_doc_freq: int
) -> DataFrame:
    """Sum each `doc`'s rare shingle `weight` per `group`, the exact set of `size` documents containing a shingle."""

    def explode_shingles(batches: Batches) -> Iterator[ColumnValues]:
        for batch in slice_batches(batches, "text"):
            sets, weights = weighted_sets(hash_shingles(batch["text"], shingle_size))
            yield sets.values.view(np.int64), batch["doc"].take(sets.rows), weights

    postings = map_batches(
        docs.select("doc", "text"),
        explode_shingles,
        f"shingle long, doc {DOCUMENT_KEY}, weight double",
    )
    # Count and exclude frequent shingles first so that their posting lists are never collected.
    frequent_shingles = stage(
        postings.groupBy("shingle")
        .count()
        .where(F.col("count") > max_doc_freq)
        .select("shingle")
    ).rows
    rare_postings = stage(postings.join(frequent_shingles, "shingle", "left_anti")).rows
    posting_list = F.collect_list(F.struct("doc", "weight")).alias("holders")
    rare_shingles = rare_postings.groupBy("shingle").agg(
        posting_list, F.count("*").alias("size")
    )
    weights = rare_shingles.select(
        F.xxhash64(F.sort_array("holders.doc")).alias("group"),
        "size",
        F.inline("holders"),
    )
    return weights.groupBy("group", "size", "doc").agg(F.sum("weight").alias("weight"))
