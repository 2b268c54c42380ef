"""Tests for tokenization, token counts and token files, validated against the tokenizer library run on whole texts."""

import math
import zlib
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_numbered_docs,
    random_text,
    with_clashing_columns,
)
from ticketmill.llm import stream_vbyte
from ticketmill.llm.queries import token_file_digests
from ticketmill.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from ticketmill.llm.token_files import read_blocks, read_token_files, write_token_files
from ticketmill.llm.tokenizing import ChunkEncoder, resolve_tokenizer_path
from ticketmill.sources.tables import read_table

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,_7aZé日🙂́\0",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def forgetful_encoder(name):
    return ChunkEncoder(
        Path(resolve_tokenizer_path(name).removeprefix("file://")).read_text(),
        memo_bytes=2000,
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    ids = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids[row].tolist() for row in range(len(ids))] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_histogram_gives_exact_truncated_totals_and_quantiles(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(30_000),
                *(random_text(n % 9, n) for n in range(39)),
            ]
        ),
        (3, "?!"),
        (None, "no id"),
    ]
    lengths = sorted(len(reference_token_ids(text)) for _, text in rows)
    histogram_df = length_histogram(
        with_clashing_columns(documents(spark, rows)), resolve_tokenizer_path()
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(length):
        tail_lengths = [n for n in lengths if n >= length]
        cdf = np.mean(np.array(lengths) <= length)
        return (
            length,
            lengths.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            len(rows),
            sum(lengths),
            cdf,
            count_retained_tokens(length),
        )

    assert_same_rows(histogram_df, map(build_expected_row, set(lengths)))
    limits = [*range(50), 2048, lengths[-1], 10**12]
    expected_totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram_df, limits), expected_totals)
    probabilities = [0.0, 0.14, 0.5, 0.56, 0.98, 0.99, 1.0]
    expected_quantiles = [
        (p, lengths[max(math.ceil(Fraction(str(p)) * len(rows)) - 1, 0)])
        for p in probabilities
    ]
    assert_same_rows(length_quantiles(histogram_df, probabilities), expected_quantiles)


def test_empty_corpus_returns_empty_histogram(spark):
    assert length_histogram(
        make_numbered_docs(spark, []), resolve_tokenizer_path()
    ).isEmpty()


@settings(max_examples=200)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trips_uint32_values(numbers):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(numbers, "<u4")), len(numbers)
        ).tolist()
        == numbers
    )


def test_stream_vbyte_stores_lengths_in_separate_control_bytes():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00, 0],
        [*range(1, 12), 0, 0, 0],
    )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(40_000),
        random_text(35_000, 1),
        *(random_text(20, seed) for seed in range(30)),
    ]
    rows = [((index * 17) % 41 - 20, text) for index, text in enumerate(texts)] + [
        (2**40, "twice")
    ] * 2
    output_dir = tmp_path / "a 100% folder"
    docs_df = with_clashing_columns(documents(spark, [*rows, (None, "no id")]))
    write_token_files(
        docs_df,
        str(output_dir),
        resolve_tokenizer_path(),
        end_id=70_000,
        file_tokens=50_000,
    )

    expected = [
        (doc_id, [*reference_token_ids(text), 70_000]) for doc_id, text in sorted(rows)
    ]
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    expected_rows = [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), offset in zip(expected, offsets)
    ]
    assert_same_rows(read_token_files(spark, str(output_dir)), expected_rows)

    ids_by_rank = np.fromfile(output_dir / "ids_by_rank.bin", "<u4")
    counts = Counter(n for _, ids in expected for n in ids)
    assert ids_by_rank[: len(counts)].tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    files = sorted(output_dir.glob("tokens-*.bin"))
    stored_doc_ids = []
    for file in files:
        with file.open("rb") as stream:
            stored_doc_ids += [
                doc_id
                for doc_ids, _ in read_blocks(stream, ids_by_rank)
                for doc_id in doc_ids
            ]
    assert len(files) > 3 and stored_doc_ids == [doc_id for doc_id, _ in expected]


def test_reading_truncated_token_file_raises(spark, tmp_path):
    write_token_files(
        make_numbered_docs(spark, ["one"]),
        str(tmp_path / "out"),
        resolve_tokenizer_path(),
        end_id=2,
    )
    (file,) = (tmp_path / "out").glob("tokens-*.bin")
    file.write_bytes(b"")
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, str(tmp_path / "out")).collect()


def test_writes_empty_corpus_and_rejects_existing_output_dir(spark, tmp_path):
    args = (
        make_numbered_docs(spark, []),
        str(tmp_path / "out"),
        resolve_tokenizer_path(),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path / "out")).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_token_file_digests_query_matches_reference(spark, small_tables):
    expected, offset = [], 0
    for doc_id, text in sorted(
        collect_rows(read_table(spark, small_tables, "documents")["doc_id", "text"])
    ):
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(token_file_digests(spark, small_tables), expected)
