"""Tests for line deduplication, checked against a brute-force pairwise edit distance reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import documents, random_words, make_numbered_docs, random_text
from ticketmill.llm import line_dedup
from ticketmill.llm.edit_neighbourhoods import (
    anchors,
    deletion_variants,
    within_edit_distance,
)
from ticketmill.llm.line_dedup import EditThreshold, deduplicate_lines


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, symbol in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other_symbol in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (symbol != other_symbol),
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, threshold):
    def is_duplicate(left, right):
        is_candidate = (
            min(len(left), len(right)) >= threshold.shortest
            and abs(len(left) - len(right)) <= threshold.edits
        )
        return left == right or (
            is_candidate and edit_distance(left, right) <= threshold.edits
        )

    seen = []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            symbols = line.split() if threshold.unit == "word" else line
            if not line.strip() or not any(
                is_duplicate(symbols, previous) for previous in seen
            ):
                retained_lines.append(line)
            seen.append(symbols)
        yield doc_id, "\n".join(retained_lines)


def apply_random_edits(symbols, num_edits, rng):
    symbols = list(symbols)
    for _ in range(num_edits):
        pos = rng.randrange(len(symbols) + 1)
        symbols[pos : pos + rng.randrange(2)] = rng.choices("abc", k=rng.randrange(2))
    return symbols


@pytest.mark.parametrize("edits", [1, 2, 3])
@settings(max_examples=200)
@given(st.text("abcdefgh", min_size=8, max_size=40), st.randoms(use_true_random=False))
def test_lines_within_edit_threshold_share_anchor_and_deletion_variant(
    edits, line, rng
):
    pair = EditThreshold(unit="character").symbols(
        pa.array([line, "".join(apply_random_edits(line, edits, rng))])
    )
    anchor_keys = anchors(pair, edits, shortest=4)
    assert set(anchor_keys[0]) & set(anchor_keys[1])
    variants = [
        {
            key
            for rows, keys, _ in deletion_variants(pair, edits)
            for key in keys[rows == n]
        }
        for n in (0, 1)
    ]
    assert variants[0] & variants[1]
    assert within_edit_distance(pair[0], pair[1], edits - 1) == (
        edit_distance(pair[0], pair[1]) < edits
    )


@pytest.mark.parametrize(
    "bound",
    [EditThreshold(), EditThreshold(2, "character", 7), EditThreshold(0)],
    ids=str,
)
def test_line_dedup_matches_brute_force_reference(spark, as_if_large, bound):
    rng = random.Random(0)
    separator = " " * (bound.unit == "word")
    originals = [rng.choices("abc", k=rng.randrange(22)) for _ in range(30)]
    lines = (
        separator.join(apply_random_edits(rng.choice(originals), rng.randrange(5), rng))
        for _ in range(240)
    )
    texts = ["\n".join(doc_lines) for doc_lines in zip(*[lines] * 4)]
    assert_same_rows(
        deduplicate_lines(make_numbered_docs(spark, texts), bound)["doc_id", "text"],
        brute_force_line_dedup(texts, bound),
    )


def test_handles_edge_case_rows(spark):
    long_line = random_text(60_000)
    many_lines = "\n".join(
        random_words(5000, letters="abcdefghijklmnopqrstuvwxyz0123456789ÄÖÜ日本語")
    )
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 0, 0)),
        ((3, "Yes.\n\nNo.\n \nYes. \r\n"), ("Yes.\n\nNo.\n \n", 2, 1)),
        ((4, "No."), ("", 0, 1)),
        ((None, "No.\nnew"), ("No.\nnew", 2, 0)),
        *[((5, "new\nNo."), ("new", 1, 1))] * 2,
        ((5, "same id"), ("same id", 1, 0)),
        ((6, f"{long_line} one"), (f"{long_line} one", 1, 0)),
        (
            (7, f"{long_line} two\n{long_line} three more"),
            (f"{long_line} three more", 1, 1),
        ),
        ((8, f"{many_lines}\nNo."), (many_lines, 5000, 1)),
    ]
    result = deduplicate_lines(
        corpora.with_clashing_columns(documents(spark, [row for row, _ in cases]))
    )
    assert_same_rows(
        result["doc_id", "text", "lines_kept", "lines_removed"],
        [(row[0], *expected) for row, expected in cases],
    )
    corpora.assert_conflicting_columns_preserved(result)


def test_candidate_pair_count_is_linear_for_templated_lines(spark, monkeypatch):
    candidate_counts = []
    verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    result = deduplicate_lines(
        make_numbered_docs(
            spark,
            [f"This page was viewed {views} times so far" for views in range(3000)],
        )
    )
    assert collect_rows(result.where("lines_kept > 0").select("doc_id")) == [(0,)]
    assert candidate_counts == [2999]


def test_empty_input_returns_empty_output(spark):
    assert deduplicate_lines(make_numbered_docs(spark, [])).isEmpty()


def test_edit_threshold_requires_min_length_greater_than_edits():
    with pytest.raises(ValueError, match="more symbols than edits"):
        EditThreshold(edits=2, shortest=2)


def test_duplicate_rows_are_verified_once(spark, monkeypatch):
    verified_counts, verify = [], line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: verified_counts.append(verify(*args).count()) or verify(*args),
    )
    line = "one two three four five six seven"
    result = deduplicate_lines(documents(spark, [(1, f"{line}\n{line} eight")] * 100))
    assert_same_rows(result, [(1, line, 1, 1)] * 100)
    assert verified_counts == [1]
