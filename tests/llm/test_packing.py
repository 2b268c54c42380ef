"""Tests for splitting documents into pieces and packing them into sequences."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_numbered_docs,
    random_text,
    with_clashing_columns,
)
from ticketmill.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    find_best_fill,
    pack_pieces,
    plan_sequences,
)
from ticketmill.llm.queries import packed_pieces
from ticketmill.llm.tokenizing import resolve_tokenizer_path
from ticketmill.sources.tables import read_table

PIECES_SCHEMA = "doc_id long, piece int, length long"


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=8), st.integers(0, 60))
def test_best_fill_maximizes_subset_sum_within_capacity(lengths, capacity):
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    best_fill = find_best_fill(Counter(lengths), capacity)
    assert best_fill <= Counter(lengths) and sum(best_fill.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(max_examples=100)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)))
def test_plan_uses_each_piece_exactly_once_at_any_scale(histogram):
    used = Counter()
    for combination, num_sequences in plan_sequences(histogram, 50):
        assert sum(combination.elements()) <= 50
        used.update(
            {length: count * num_sequences for length, count in combination.items()}
        )
    assert used == histogram


def test_fills_sequences_where_greedy_best_fit_would_leave_gaps(spark, as_if_large):
    pieces_df = make_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate([4, 3, 3] * 400)],
        PIECES_SCHEMA,
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert sequence_lengths(packed_df) == [10] * 400
    assert_same_rows(packed_df, pack_pieces(pieces_df.repartition(5), 10))


def test_packs_edge_case_documents_at_correct_offsets(spark):
    boundary_texts = ["a" + " a" * (num_tokens - 2) for num_tokens in (63, 64, 65, 128)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, random_text(20_000)]),
        (5, "a"),
        (5, "other"),
        (None, "no id"),
    ]
    pieces_df = split_into_pieces(
        with_clashing_columns(documents(spark, rows)),
        resolve_tokenizer_path(),
        64,
        end_id=0,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 64)
    assert_same_rows(packed_df.select(*pieces_df.columns), expected_pieces(rows, 64))
    corpora.assert_conflicting_columns_preserved(packed_df)
    assert max(sequence_lengths(packed_df)) == 64

    sequences = dict(collect_rows(assemble_sequences(packed_df)["sequence_id", "ids"]))
    for sequence_id, offset, ids in collect_rows(
        packed_df["sequence_id", "offset", "ids"]
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_corpus_returns_no_pieces(spark):
    assert pack_pieces(
        split_into_pieces(
            make_numbered_docs(spark, []), resolve_tokenizer_path(), 64, 0
        ),
        64,
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_packed_pieces_query_uses_near_optimal_sequence_count(spark, medium_tables):
    packed_df = packed_pieces(spark, medium_tables)
    pieces = expected_pieces(
        collect_rows(read_table(spark, medium_tables, "documents")["doc_id", "text"]),
        2048,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
