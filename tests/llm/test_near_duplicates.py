"""Tests for near-duplicate clustering, validated against exact pairwise document similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import values
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    random_words,
    make_numbered_docs,
    split_words,
    random_text,
)
from ticketmill.llm import group_links
from ticketmill.llm.arrays import RaggedArray, mix64
from ticketmill.llm.dart_minhash import dart_signatures, hash_shingles, weighted_jaccard
from ticketmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ticketmill.llm.queries import near_duplicate_classes
from ticketmill.sources.tables import read_table


def weighted_shingles(text):
    words = split_words(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def brute_force_clusters(rows):
    shingles, roots = {doc_id: weighted_shingles(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for left_id, right_id in combinations(shingles, 2):
        if (
            roots[left_id] != roots[right_id]
            and reference_jaccard(shingles[left_id], shingles[right_id]) >= 0.8
        ):
            new_root, old_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return [(doc_id, root, doc_id == root) for doc_id, root in roots.items()]


def perturb_words(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize("elements", [1, 7, 5000])
def test_signature_match_rate_estimates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).uniform(0.2, 4, (2, elements))
    sets = RaggedArray.of_lengths(
        np.tile(mix64(np.arange(elements)), 2), [elements] * 2
    )
    left, right = dart_signatures(sets, weights.ravel(), 4096)
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert (
        dart_signatures(RaggedArray.of_lengths(sets[1], [elements]), weights[1], 4096)
        == right
    ).all()


def test_weighted_jaccard_accounts_for_repeated_shingles():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdef"[:vocab_size], k=size))
        for vocab_size in (2, 6)
        for size in (3, 40, 9000, 9000)
    ]
    actual = weighted_jaccard(
        hash_shingles(pa.array(texts), 5), slice(0, 7), slice(7, 8)
    )
    shingle_sets = [weighted_shingles(text) for text in texts]
    assert actual[:, 0] == pytest.approx(
        [reference_jaccard(shingles, shingle_sets[7]) for shingles in shingle_sets[:7]]
    )


def test_multi_block_groups_match_brute_force(spark, as_if_large):
    rng, base, chain_words = (
        random.Random(0),
        random_words(100),
        random_words(100, seed=1),
    )
    near_threshold = [perturb_words(base, rng.randint(1, 4), rng) for _ in range(120)]
    variants = [perturb_words(words, 1, rng) for words in near_threshold[:40]]
    chain = [chain_words := perturb_words(chain_words, 2, rng) for _ in range(20)]
    texts = [
        " ".join(words) for words in (*near_threshold, *variants, *chain, *chain[:5])
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    expected = brute_force_clusters(rows)
    assert 20 < sum(keep for *_, keep in expected) < 100
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_members=8)
        ),
        expected,
    )


@pytest.fixture
def rows_in_tiles(monkeypatch):
    """Record the member count and the number of rows assigned to tiles in each comparison pass."""
    counts = []
    links_in_tiles = group_links._links_in_tiles

    def links_in_tiles_spy(members, tiles, similar):
        counts.append(
            tuple(members.agg(F.count("*"), F.zeroifnull(F.sum(F.size(tiles)))).first())
        )
        return links_in_tiles(members, tiles, similar)

    monkeypatch.setattr(group_links, "_links_in_tiles", links_in_tiles_spy)
    return counts


def test_near_duplicates_and_templated_pages_avoid_all_pairs_comparison(
    spark, rows_in_tiles
):
    rng = random.Random(0)
    base = random_words(120)
    template = random_text(100, seed=1)
    copies = [" ".join(perturb_words(base, 1, rng)) for _ in range(1000)]
    pages = [f"{template} {random_text(20, seed)}" for seed in range(2, 1002)]
    clusters_df = cluster_near_duplicates(
        make_numbered_docs(spark, [*copies, *pages, f"{pages[0]} twin"]),
        SimilarityConfig(block_members=32),
    )
    assert values(clusters_df, "class_id") == [0] * 1000 + [1000, *range(1000, 2000)]
    assert not [
        (num_members, num_rows)
        for num_members, num_rows in rows_in_tiles
        if num_rows > 1.2 * num_members
    ]


def test_variants_just_below_threshold_are_compared_only_when_edits_overlap(
    spark, rows_in_tiles
):
    rng, base = random.Random(0), random_words(100)
    rows = [(0, " ".join(base))]
    for doc_id in range(1, 600):
        edits = {
            position: f"typo{rng.randrange(12)}"
            for position in rng.sample(range(5, 95, 5), 3)
        }
        rows.append(
            (
                doc_id,
                " ".join(
                    edits.get(position, word) for position, word in enumerate(base)
                ),
            )
        )
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_members=24)
        ),
        brute_force_clusters(rows),
    )
    num_members, num_rows = rows_in_tiles[1]
    assert num_rows <= 1.2 * num_members


def test_short_document_in_large_group_does_not_trigger_all_pairs_comparison(
    spark, rows_in_tiles
):
    template = random_words(100, seed=1)
    pages = [f"{' '.join(template)} {random_text(20, seed)}" for seed in range(2, 1002)]
    clusters_df = cluster_near_duplicates(
        make_numbered_docs(spark, [*pages, " ".join(template[:92])]),
        SimilarityConfig(block_members=32),
    )
    assert values(clusters_df, "class_id") == list(range(1001))
    assert not [
        (num_members, num_rows)
        for num_members, num_rows in rows_in_tiles
        if num_rows > 1.2 * num_members
    ]


def test_large_group_with_mixed_lengths_matches_brute_force(spark):
    rng = random.Random(0)
    template = random_words(100)
    suffixes = [random_words(30, seed) for seed in range(1, 150)]
    pages = (
        template[rng.choice([0, 0, 6]) :] + rng.choice(suffixes)[: rng.randint(9, 30)]
        for _ in range(260)
    )
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(pages)]
    expected = brute_force_clusters(rows)
    assert 30 < sum(keep for *_, keep in expected) < 200
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_members=8)
        ),
        expected,
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    nine_words = random_words(9)
    long_doc_words = random_words(50_000, seed=1)
    cases = [
        (1, None, 1),
        (2, "", 1),
        (3, "?!", 3),
        (4, "...", 4),
        *[(5, "Two words", 5)] * 2,
        (6, "two, WORDS!", 5),
        (None, "Two words", None),
        (7, " ".join(nine_words), 7),
        (8, " ".join(nine_words[:8]), 7),
        (9, " ".join(nine_words[:7]), 9),
        (10, " ".join(long_doc_words), 10),
        (11, " ".join(long_doc_words[5000:]), 10),
        (12, " ".join(long_doc_words[:40_000]) + " " + random_text(10_000, seed=2), 12),
    ]
    docs_df = corpora.with_clashing_columns(
        documents(spark, [case[:2] for case in cases])
    )
    assert_same_rows(
        cluster_near_duplicates(docs_df),
        [(doc_id, root, doc_id == root) for doc_id, _, root in cases],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and values(
        deduplicated_df, "doc_id"
    ) == [1, 3, 4, 5, 7, 9, 10, 12, None]
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_corpus_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_numbered_docs(spark, [])).isEmpty()


def test_near_duplicate_classes_query_matches_brute_force(spark, small_tables):
    rows = collect_rows(read_table(spark, small_tables, "documents")["doc_id", "text"])
    assert_same_rows(
        near_duplicate_classes(spark, small_tables), brute_force_clusters(rows)
    )
