"""Tests for benchmark decontamination. The benchmark items, answers and paraphrases are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, values
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    make_numbered_docs,
    split_words,
    random_text,
    with_clashing_columns,
)
from ticketmill.llm.decontamination import (
    LeakConfig,
    drop_contaminated,
    find_leaks,
    longest_common_subsequence,
)
from ticketmill.llm.latent_space import split_passages, fit_latent_space
from ticketmill.llm.queries import benchmark_leaks
from ticketmill.llm.text_features import words
from ticketmill.sources.tables import read_table

BENCHMARK_SCHEMA = "item_id long, text string"


def find_ngram_overlaps(docs, items):
    """Return all (doc_id, item_id) pairs that share a word 13-gram."""

    def extract_ngrams(text):
        tokens = split_words(text)
        return set(zip(*(tokens[offset:] for offset in range(13))))

    item_ngrams, doc_ngrams = (
        [(row_id, extract_ngrams(text)) for row_id, text in rows]
        for rows in (items, docs)
    )
    return {
        (doc_id, item_id)
        for doc_id, doc_set in doc_ngrams
        for item_id, item_set in item_ngrams
        if item_set & doc_set
    }


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=30)
)
def test_lcs_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for j, other_word in enumerate(second):
            row.append(
                prev_row[j] + 1 if word == other_word else max(row[-1], prev_row[j + 1])
            )
    assert longest_common_subsequence(first, second) == row[-1]


def test_cooccurring_words_are_similar_in_latent_space(spark):
    rng = random.Random(0)
    topics = [random_words(20, seed) for seed in range(3)]
    docs = make_numbered_docs(
        spark, [" ".join(rng.sample(topic, 12)) for topic in topics * 60]
    )
    space = fit_latent_space(docs, docs.limit(9), rank=3)
    assert space.basis.T @ space.basis == pytest.approx(np.eye(3), abs=1e-3)

    texts = pa.array(
        [" ".join(part) for part in (topics[0][:10], topics[0][10:], topics[1][:10])]
    )
    query, same_topic, other_topic = (
        vector / np.linalg.norm(vector)
        for vector in space.project(split_passages(words(texts)))
    )
    assert query @ same_topic > 0.95 and abs(query @ other_topic) < 0.1


def test_flags_paraphrases_answers_and_quotes_but_not_incidental_overlap(spark):
    item = random_words(40)
    prefix = random_text(70, seed=1)
    suffix = random_text(70, seed=2)

    def replace_words(count_per_five):
        return " ".join(
            "other" if i % 5 < count_per_five else word for i, word in enumerate(item)
        )

    contaminated = {
        1: ", ".join(item).upper(),
        2: replace_words(1),
        3: " and so ".join(
            " ".join(item[start : start + 8]) for start in range(0, 40, 8)
        ),
        4: f"{replace_words(2)} The answer: blue whale",
        5: " ".join(item[10:25]),
    }
    clean = {
        6: replace_words(2),
        7: " ".join(reversed(item)),
        8: " ".join(item[:9]) + " blue whale",
    }
    docs = documents(
        spark,
        [
            (doc_id, f"{prefix} {text} {suffix}")
            for doc_id, text in (contaminated | clean).items()
        ],
    )
    docs = docs.union(
        documents(
            spark, [(100 + seed, random_text(100, 100 + seed)) for seed in range(50)]
        )
    )
    benchmark = make_df(
        spark, [(7, " ".join(item), "Blue whale")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    expected = [
        (1, 1.0, False, True),
        (2, 0.8, False, False),
        (3, 1.0, False, False),
        (4, 0.6, True, False),
    ]
    leaks = find_leaks(docs, benchmark)["doc_id", "lcs_share", "has_answer", "quoted"]
    assert_same_rows(leaks, [*expected, (5, 15 / 40, False, True)])


def test_handles_edge_case_rows(spark):
    short_item = random_text(20)
    long_item = random_text(500, seed=1)
    items = [
        (1, short_item),
        (1, short_item),
        (None, short_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "a"),
        (6, "?!"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{random_text(50_000, seed=2)} {long_item}"),
        (None, long_item),
        *[(21, short_item)] * 2,
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (21, "clean"), (None, "clean")])
    )
    args = (
        docs,
        with_clashing_columns(make_df(spark, items, BENCHMARK_SCHEMA)),
        LeakConfig(block_bytes=1000),
    )
    assert_same_rows(
        find_leaks(*args)["doc_id", "item_id"],
        [(20, 2), (None, 2), *[(21, 1), (21, None)] * 2],
    )
    clean_docs = drop_contaminated(*args[:2])
    assert clean_docs.columns == docs.columns and values(clean_docs, "doc_id") == [
        *range(len(EDGE_CASE_TEXTS)),
        21,
        None,
    ]
    corpora.assert_conflicting_columns_preserved(clean_docs)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, random_text(20))]), ([random_text(20)], []), ([None], [(1, "?")])],
)
def test_finds_no_leaks_when_corpus_or_benchmark_has_no_words(spark, texts, items):
    assert find_leaks(
        make_numbered_docs(spark, texts), make_df(spark, items, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_benchmark_leaks_match_brute_force_ngram_overlap(spark, medium_tables):
    docs, items = (
        collect_rows(read_table(spark, medium_tables, name))
        for name in ("documents", "benchmark")
    )
    expected = find_ngram_overlaps([row[:2] for row in docs], items)
    assert (
        expected
        and set(
            collect_rows(benchmark_leaks(spark, medium_tables)["doc_id", "item_id"])
        )
        == expected
    )


def test_index_has_high_recall_on_injected_paraphrases(spark, medium_tables):
    benchmark = read_table(spark, medium_tables, "benchmark")
    rng = random.Random(0)
    items = collect_rows(benchmark)
    rows = []
    injected = set()
    for doc_id, text in collect_rows(
        read_table(spark, medium_tables, "documents")["doc_id", "text"]
    ):
        doc_words, (item_id, item) = text.split(" "), rng.choice(items)
        if doc_id % 4 == 0:
            paraphrase = split_words(item)
            for i in rng.sample(range(len(paraphrase)), len(paraphrase) // 4):
                paraphrase[i] = rng.choice(doc_words)
            doc_words.insert(rng.randrange(len(doc_words)), " ".join(paraphrase))
            injected.add((doc_id, item_id))
        rows.append((doc_id, " ".join(doc_words)))
    detected = set(
        collect_rows(find_leaks(documents(spark, rows), benchmark)["doc_id", "item_id"])
    )
    assert len(detected & injected) >= 0.97 * len(injected)
    assert detected <= injected | find_ngram_overlaps(rows, items)


def test_latent_space_is_fitted_on_all_documents(spark):
    rare_docs = [random_words(12, seed) for seed in range(1, 21)]
    docs = make_numbered_docs(
        spark,
        [" ".join(random_words(12))] * 3000
        + [" ".join(tokens) for tokens in rare_docs],
    )
    space = fit_latent_space(docs, docs.limit(1), rank=32)
    halves = (
        pa.array([" ".join(tokens[part]) for tokens in rare_docs])
        for part in (slice(6), slice(6, None))
    )
    left, right = (space.project(split_passages(words(texts))) for texts in halves)
    similarities = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    assert similarities == pytest.approx(np.eye(len(rare_docs)), abs=0.05)
