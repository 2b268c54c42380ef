"""Tests for top-k inner product search, validated against brute-force scoring."""

import math
import random

import pytest

from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_clashing_columns
from ticketmill.duckdb_sql import duckdb_sql
from ticketmill.llm import top_k
from ticketmill.llm.queries import nearest_embeddings
from ticketmill.llm.top_k import quantize, top_k_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in vectors
            if n != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def random_vectors(count, dimensions, low, high):
    rng = random.Random(0)
    return [
        (n, [rng.randint(low, high) for _ in range(dimensions)])
        for n in rng.sample(range(10**6), count)
    ]


@pytest.mark.parametrize(
    ("most", "slices", "block_queries"),
    [(1, 2, 100), (1000, 3, 7), (10**8, 2, 100)],
    ids=["ties", "blocks", "huge"],
)
def test_top_k_matches_brute_force(spark, as_if_large, most, slices, block_queries):
    vectors = (
        random_vectors(900, 7, -most, most)
        + [(-n, [most] * 7) for n in range(1, 40)]
        + [(-50, [1]), (-51, [])]
    )
    queries = [*vectors[:6], *vectors[-4:], vectors[900], (-60, [0] * 7)]
    input_dfs = (
        with_clashing_columns(make_df(spark, rows * 2, VECTORS_SCHEMA))
        for rows in (vectors, queries)
    )
    assert_same_rows(
        top_k_inner_products(*input_dfs, 5, slices, block_queries),
        brute_force_top_k(vectors, queries, 5),
    )


@pytest.mark.parametrize("count", [0, 1, 4, 60])
def test_handles_few_vectors_and_all_negative_scores(spark, count):
    vectors = random_vectors(count, 4, 1, 9)
    queries = [*vectors[:1], (-1, [-3, -1, -4, -1])]
    result_df = top_k_inner_products(
        make_df(spark, vectors, VECTORS_SCHEMA), make_df(spark, queries, VECTORS_SCHEMA)
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, queries, 10))


def test_empty_query_set_returns_no_rows(spark):
    assert top_k_inner_products(
        make_df(spark, [(1, [1])], VECTORS_SCHEMA), make_df(spark, [], VECTORS_SCHEMA)
    ).isEmpty()


def test_score_cutoff_prunes_most_entries(spark, monkeypatch):
    captured, entries_above = [], top_k._entries_above
    monkeypatch.setattr(
        top_k,
        "_entries_above",
        lambda *args: captured.append(entries_above(*args)) or captured[0],
    )
    vectors = random_vectors(50_000, 32, -100, 100)
    top_k_inner_products(
        make_df(spark, vectors, VECTORS_SCHEMA),
        make_df(spark, [*vectors[:4], (-1, [0] * 32)], VECTORS_SCHEMA),
    )
    assert captured[0].count() < 5 * 50_000 / 10


def test_quantize_floors_components_and_drops_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 0.0],
        [3e38],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (9, [0.5, -0.0001, 0.0009]),
        (10, []),
    ]
    assert_same_rows(
        quantize(make_df(spark, rows, "vec_id long, embedding array<float>")),
        [(9, [512, -1, 0]), (10, [])],
    )


def test_nearest_embeddings_query_matches_duckdb(spark, medium_tables):
    assert_matches_sql(
        nearest_embeddings(spark, medium_tables),
        duckdb_sql(nearest_embeddings),
        medium_tables,
    )
