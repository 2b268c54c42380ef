"""Tests for secret scanning, validated against Python regexes. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    with_clashing_columns,
)
from ticketmill.llm.queries import secret_digests
from ticketmill.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    generate_labelled_tokens,
)
from ticketmill.sources.tables import read_table

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    "token=",
    "API_KEY: ",
    "passwd' = \"",
    "AKIA",
    "ZZ99ZZ9",
    "0123abcd",
    "f",
    "x.y",
    " ",
    "\n",
    "🙂",
    "é",
]


def expected_secret_spans(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return fit_secret_model(
        generate_labelled_tokens(
            read_table(spark, small_tables, "documents").where("doc_id % 2 = 0")
        )
    )


def test_pattern_spans_use_code_point_offsets(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in [*range(200), 200_000]]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "token=token: abcdefghijklmn", *texts]),
        (None, texts[150]),
        *[(9, texts[99])] * 2,
    ]
    scanned_df = find_secrets(
        with_clashing_columns(documents(spark, rows)).withColumn("secrets", F.lit(1)),
        model,
    )
    actual = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["kind"] != "random"
            ],
        )
        for doc_id, spans in collect_rows(scanned_df["doc_id", "secrets"])
    ]
    assert {kind for _, spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_same_rows(
        actual, [(doc_id, expected_secret_spans(text)) for doc_id, text in rows]
    )
    corpora.assert_conflicting_columns_preserved(scanned_df)


def test_assignment_span_locates_value_for_redaction(spark, model):
    text = 'é Secret = "correct.horse.staple" ok'
    ((span,),) = (
        find_secrets(make_numbered_docs(spark, [text]), model).select("secrets").first()
    )
    assert text[span.value_start : span.end] == "correct.horse.staple"


def test_model_distinguishes_random_strings_from_identifiers_on_holdout_data(
    spark, small_tables, model
):
    rng = random.Random(0)
    holdout_rows = collect_rows(
        read_table(spark, small_tables, "documents")
        .where("doc_id % 2 = 1")
        .select("text")
    )
    words = re.findall(r"\b[a-z]{5,}\b", " ".join(text for (text,) in holdout_rows))
    phrases = [" ".join(rng.sample(words, 4)) for _ in range(100)]
    styles = [
        (str.lower, "_"),
        (str.lower, "-"),
        (str.lower, "/"),
        (str.title, ""),
        (str.upper, "_"),
    ]
    identifiers = [
        case_fn(phrase).replace(" ", sep)
        for phrase in phrases
        for case_fn, sep in styles
    ] + ["4" + "1" * 15]
    alphabets = [
        string.digits + letters
        for letters in (string.ascii_letters + "+/", string.ascii_uppercase, "ABCDEF")
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]

    def get_detection_rate(tokens):
        scanned_df = find_secrets(
            make_numbered_docs(spark, [f"see {token}." for token in tokens]), model
        )
        return scanned_df.selectExpr(
            "avg(int(array_contains(secrets.kind, 'random')))"
        ).first()[0]

    assert get_detection_rate(keys) >= 0.98 and get_detection_rate(identifiers) <= 0.01


def test_log_likelihood_ratio_uses_smoothed_transition_counts(spark):
    samples = [
        ("abab", True),
        ("aac", False),
        ("a", True),
        ("", True),
        (None, True),
        ("ab", None),
        ("aé", False),
    ]
    fitted_model = fit_secret_model(
        make_df(spark, samples, "token string, is_random boolean")
    )
    (ratio,) = (
        spark.range(1)
        .select(fitted_model.log_likelihood_ratios(F.lit(["abz"]))[0])
        .first()
    )
    assert ratio == pytest.approx(math.log(2.5 / 0.5), abs=1e-3)


def test_empty_corpus_returns_no_secrets(spark):
    docs_df = make_numbered_docs(spark, [])
    assert find_secrets(
        docs_df, fit_secret_model(generate_labelled_tokens(docs_df))
    ).isEmpty()


def test_secret_digests_query_matches_reference_without_shuffle_or_python_udfs(
    spark, medium_tables
):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, medium_tables, "documents")["doc_id", "text"]
    ):
        spans = expected_secret_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind, *_ in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    digests_df = secret_digests(spark, medium_tables)
    assert_same_rows(digests_df.drop("spans", "n_random"), expected)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(digests_df))
