"""Tests for the pipeline from raw documents to packed sequences. The corpus and its two languages are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_identified, run
from tests.builders import make_df, values
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    reference_token_ids,
    random_words,
    random_text,
    with_clashing_columns,
)
from ticketmill.workspace import get_shared_folder, stage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"xx": "aeibcdfg", "yy": "ouystvwz"}
BENCHMARK_TEXT = random_text(25, 1000, ALPHABETS["xx"])


def make_document(doc_id, text, lang="xx"):
    return doc_id, text, lang, None, len(text) if text else None


@pytest.fixture
def tables(spark, tmp_path):
    make_df(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_only_the_rows_it_targets(spark, tables):
    clean_rows = [
        make_document(n, random_text(150, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 10)
    ]
    clean_rows += [
        make_document(20, random_text(30_000, 20, ALPHABETS["xx"]), None),
        make_document(None, random_text(50, 21, ALPHABETS["xx"])),
    ]
    words = random_words(150, 0, ALPHABETS["xx"])
    unique_line = random_text(30, 22, ALPHABETS["xx"])
    dropped_by_stage = {
        "language_id": [
            make_document(30, None),
            make_document(31, ""),
            make_document(32, "1234 ?!"),
        ],
        "line_dedup": [make_document(33, clean_rows[2][1])],
        "near_dedup": [
            make_document(34, " ".join(words[:70]) + "\n" + " ".join(words[70:])),
            clean_rows[4],
        ],
        "decontamination": [
            make_document(
                35, f"{random_text(80, 23, ALPHABETS['xx'])} {BENCHMARK_TEXT}."
            )
        ],
    }
    rows = [
        *clean_rows,
        make_document(40, f"{clean_rows[2][1]}\n{unique_line}"),
        *(row for dropped in dropped_by_stage.values() for row in dropped),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)).withColumns(
        {"score": F.lit(7), "lines_kept": F.lit(7)}
    )
    expected_dtypes = docs_df.dtypes
    for stage_name, stage_fn in STAGES[:-1]:
        docs_df = stage(stage_fn(spark, docs_df, tables)).rows
        for row in dropped_by_stage[stage_name]:
            rows.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(
            docs_df["doc_id", "score", "lines_kept"], [(row[0], 7, 7) for row in rows]
        )
    corpora.assert_conflicting_columns_preserved(docs_df)
    expected_rows = [*clean_rows, make_document(40, unique_line)]
    assert_same_rows(docs_df[docs_df.columns[:5]], expected_rows)

    tokens_by_doc = {}
    for doc_id, ids in collect_rows(
        STAGES[-1][1](spark, docs_df, tables).orderBy("piece")["doc_id", "ids"]
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text, *_ in expected_rows
    }


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, tables
):
    docs_df = make_df(
        spark,
        [
            make_document(1, "words", None),
            make_document(2, "42", None),
            make_document(3, None, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    assert values(keep_identified(spark, docs_df, tables), "doc_id") == [1]


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_output(spark, tables):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tables}/documents.parquet")
    workspace = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_stage_dirs = set(workspace.rglob("stage-*"))
    packed_df = run(spark, tables)
    assert packed_df.isEmpty() and {"ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
    assert len(set(workspace.rglob("stage-*")) - existing_stage_dirs) == 1
