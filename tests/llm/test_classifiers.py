"""Tests for language identification and toxicity scoring. The languages and insults are synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, values
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    make_numbered_docs,
    random_text,
    with_clashing_columns,
)
from ticketmill.llm.language_id import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
)
from ticketmill.llm.queries import identified_languages, toxicity_scores
from ticketmill.llm.toxicity import fit_toxicity_model, log_count_ratios, score_toxicity
from ticketmill.sources.tables import read_table

LABELLED = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"
ALPHABETS = {
    f"l{n}": "aeo" + "bcdfghjklmnpqrstvwxzжшщλμπ"[3 * n : 3 * n + 4] for n in range(8)
}


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 40])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codebook = codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors_and_downweights_weak_classifiers():
    codebook = codewords(16)
    weights = np.ones((16, 15))
    margins = codebook * np.where(np.arange(15) < 3, -1, 1)
    assert LanguageModel((), codebook, None, weights).losses(margins).argmin(
        axis=1
    ).tolist() == list(range(16))

    mixed_margins = np.where(
        np.cumsum(codebook[0] != codebook[1]) <= 5, codebook[1], codebook[0]
    )[None]
    assert (
        LanguageModel((), codebook, None, weights / 15)
        .losses(mixed_margins)[0, :2]
        .argmin()
        == 1
    )
    weights[0] = mixed_margins[0] == codebook[0]
    assert (
        LanguageModel((), codebook, None, weights / weights.sum(axis=1, keepdims=True))
        .losses(mixed_margins)
        .argmin()
        == 0
    )


def test_identifies_language_from_full_text_and_flags_ambiguous_documents(spark):
    examples = [
        (seed, random_text(200, seed, ALPHABETS[lang]), lang)
        for seed, lang in enumerate([*ALPHABETS] * 8)
    ]
    invalid_examples = [
        (None, random_text(9, 0, ALPHABETS["l0"]), "l0"),
        (90, None, "l9"),
        (91, "42", "l9"),
        (92, "text", None),
    ]
    model = fit_language_model(
        with_clashing_columns(make_df(spark, examples + invalid_examples, LABELLED))
    )
    assert model.languages == tuple(ALPHABETS)

    mixed_language_text = (
        random_text(3000, 0, ALPHABETS["l1"])
        + " "
        + random_text(40_000, 0, ALPHABETS["l5"])
    )
    cases = [
        (n, random_text(15, 99, letters).upper(), lang, False)
        for n, (lang, letters) in enumerate(ALPHABETS.items())
    ]
    cases += [
        (10 + n, text, "und", False) for n, text in enumerate([None, "", "12 ?!", "🙂"])
    ]
    cases += [cases[0], (None, mixed_language_text, "l5", False)]
    docs = with_clashing_columns(
        documents(spark, [*(case[:2] for case in cases), (20, "日本語のテキスト" * 9)])
    )
    predictions = identify_languages(docs.withColumn("score", F.lit("old")), model)
    unambiguous = predictions.where("doc_id IS DISTINCT FROM 20")
    assert_same_rows(unambiguous["doc_id", "text", "lang_pred", "ambiguous"], cases)
    assert set(
        collect_rows(
            unambiguous.selectExpr(
                "if(lang_pred = 'und', score = 0, score BETWEEN 0.8 AND 1)"
            )
        )
    ) == {(True,)}
    assert collect_rows(
        predictions.where("doc_id = 20").selectExpr("ambiguous", "score < 0.5")
    ) == [(True, True)]
    corpora.assert_conflicting_columns_preserved(predictions)


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), ([(1, "word", "xx")], ("xx", 1.0))]
)
def test_language_model_handles_zero_or_one_language(spark, examples, expected):
    model = fit_language_model(make_df(spark, examples, LABELLED))
    assert collect_rows(
        identify_languages(make_numbered_docs(spark, ["text"]), model)[
            "lang_pred", "score"
        ]
    ) == [expected]
    assert identify_languages(make_numbered_docs(spark, []), model).isEmpty()


def test_language_id_accuracy_on_held_out_documents(spark, medium_tables):
    predictions = identified_languages(spark, medium_tables).join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    rows = collect_rows(
        predictions.selectExpr(
            "doc_id", "held_out", "lang = lang_pred AND NOT ambiguous"
        )
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in rows
    )
    assert np.mean([is_correct for _, held_out, is_correct in rows if held_out]) >= 0.98


def test_log_count_ratios_reflect_counts_and_are_zero_for_uninformative_features():
    toxic, clean, rare, common = log_count_ratios(
        np.array([0, 900, 0, 9100]), np.array([900, 0, 2, 9098])
    )
    assert (
        toxic == pytest.approx(np.log(1801), rel=0.02)
        and clean == -toxic
        and rare == common == 0
    )


def test_detects_toxicity_at_any_position_and_handles_edge_cases(spark):
    rng = random.Random(0)
    vocabulary = random_words(300)
    insults = "zorgle Blarghead"
    texts = [
        " ".join(rng.choices(vocabulary, k=40)) + f" {insults}" * (n % 5 == 0)
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (0, 1),
        (1, None),
        (None, 1),
        (300, 0),
        (999, 1),
    ]
    training_dfs = map(
        with_clashing_columns,
        [make_numbered_docs(spark, [*texts, None]), make_df(spark, labels, LABELS)],
    )
    long_text = " ".join(rng.choices(vocabulary, k=40_000))
    cases = [(n, text, 0) for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])]
    cases += [
        (50, f"{long_text} {insults}", 1),
        (None, insults.upper(), 1),
        *[(51, f"you {insults}!", 1)] * 2,
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    scored = score_toxicity(docs, fit_toxicity_model(*training_dfs))
    assert_same_rows(scored["doc_id", "text", "predicted"], cases)
    assert set(
        collect_rows(
            scored.selectExpr("score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5)")
        )
    ) == {(True,)}
    corpora.assert_conflicting_columns_preserved(scored)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_toxicity_score_is_constant_when_a_class_is_missing(spark, labels, predicted):
    docs = make_numbered_docs(spark, ["some text", "another one", None])
    model = fit_toxicity_model(docs, make_df(spark, labels, LABELS))
    assert values(
        score_toxicity(docs, model)["score", "predicted"].distinct(), "predicted"
    ) == [predicted]
    assert score_toxicity(make_numbered_docs(spark, []), model).isEmpty()


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, medium_tables):
    scored = toxicity_scores(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    rows = collect_rows(scored["doc_id", "held_out", "toxic", "predicted"])
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    toxic, predicted = np.array([row[2:] for row in rows if row[1]]).T
    assert np.mean(toxic == predicted) >= 0.95 and predicted[toxic == 1].mean() >= 0.6
