"""Tests for listing, looking up and reading object store files, and for parsing event notifications."""

import gzip
import json
import random
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import (
    csv_text,
    make_df,
    make_message,
    messages,
    make_s3_notification,
    write_files,
    ticket,
    tickets,
    values,
)
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from ticketmill.functions import csv_text as grammar
from ticketmill.functions.object_keys import decode_key
from ticketmill.sources.csv_records import loadable, read_records
from ticketmill.sources.notifications import route_notifications
from ticketmill.sources.object_store import (
    find_entries,
    list_objects,
    read_objects,
    read_zone,
    rewrite_objects,
)
from ticketmill.sources.store_files import (
    HEAD_BYTES,
    StoreFiles,
    for_each_row,
    make_arrow_mapper,
)

RAW_ZONE_KEYS = [
    "raw/.dot",
    "raw/10:30.csv",
    "raw/_under.csv",
    "raw/a.csv",
    "raw/sub/deep/b",
    "raw/é 100%+[1].gz",
]
NON_RAW_ZONE_KEYS = ["raw2/c.csv", "RAW/d.csv", "processed/raw/e.csv", "raw.csv"]


def test_list_objects_filters_only_by_prefix(spark, tmp_path):
    write_files(tmp_path, dict.fromkeys(RAW_ZONE_KEYS + NON_RAW_ZONE_KEYS, "a,b\n"))
    assert values(list_objects(spark, str(tmp_path)), "object_key") == RAW_ZONE_KEYS
    assert values(list_objects(spark, str(tmp_path), "raw/su"), "object_key") == [
        "raw/sub/deep/b"
    ]
    assert list_objects(spark, str(tmp_path), "elsewhere/").isEmpty()


def test_reads_each_key_once_and_uses_native_reader_for_plain_keys(spark, tmp_path):
    root = str(tmp_path / "a [store]")

    def read_raw_zone():
        return read_zone(list_objects(spark, root), root, "raw/", loadable)

    write_files(root, {"raw/a.csv": csv_text(ticket())})
    assert "MapInArrow" not in get_executed_plan(read_raw_zone())
    write_files(
        root, dict.fromkeys(RAW_ZONE_KEYS + NON_RAW_ZONE_KEYS, csv_text(ticket()))
    )
    assert_same_rows(
        read_raw_zone()["object_key", "content"],
        [(key, csv_text(ticket())) for key in RAW_ZONE_KEYS],
    )


def test_flat_directory_listing_is_paginated(tmp_path):
    write_files(tmp_path, {f"raw/{number}": "" for number in range(1500)})
    entries = StoreFiles(f"file:{tmp_path}").files_below("raw", None, None)
    next(entries)
    write_files(tmp_path, {f"raw/{number}": "grown" for number in range(1500)})
    assert [size for _, size, _ in entries] == [0] * 999 + [5] * 500


def measure_peak_memory(root, method, row: dict, expected: dict, times: int) -> int:
    """Map `method` over `times` copies of `row`, check the output, and return peak Python memory usage in bytes."""
    input_batch = pa.RecordBatch.from_pylist([row] * times)
    expected_batch = pa.RecordBatch.from_pylist([expected])
    batches = make_arrow_mapper(
        f"file:{root}", for_each_row(method), expected_batch.schema
    )([input_batch])
    tracemalloc.start()
    try:
        assert (
            sum(
                batch.slice(i, 1) == expected_batch
                for batch in batches
                for i in range(len(batch))
            )
            == times
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("compressed", [False, True])
def test_task_memory_is_bounded_for_large_chunks(tmp_path, compressed):
    text = b"a\n" + random.Random(0).randbytes(2 << 20).hex("\n", 100).encode()
    file_bytes = gzip.compress(text, 1) if compressed else text
    write_files(tmp_path, {"raw/a": file_bytes})
    chunk = {"object_key": "raw/a", "compressed": compressed, "start": 2}
    row = chunk | {
        "size": len(file_bytes),
        "head": b"a\n",
        "end": len(file_bytes),
        "piece_bytes": len(text),
    }
    assert measure_peak_memory(
        tmp_path, StoreFiles.pieces, row, chunk | {"content": text}, times=20
    ) < 6 * len(text)


def test_task_memory_is_bounded_for_long_listing(tmp_path):
    write_files(tmp_path, {"raw/a": "a\n"})
    entry = {"object_key": "raw/a", "size": 2, "modified": 0}
    assert (
        measure_peak_memory(tmp_path, StoreFiles.opened, entry, entry, times=20_000)
        < 2 << 20
    )


def test_notified_keys_do_not_allow_path_traversal(spark, tmp_path):
    write_files(
        tmp_path, {"store/raw/a.csv": "a", "store/processed/b": "b", "private": "c"}
    )
    keys = [
        "raw/a.csv",
        "raw/a.csv",
        "raw/gone.csv",
        "raw/../processed/b",
        "raw/../../private",
        "raw/" + "x" * 400,
    ]
    entries = find_entries(
        make_df(spark, zip(keys), "object_key string"), str(tmp_path / "store")
    )
    assert values(entries, "object_key") == ["raw/a.csv"]


@pytest.mark.parametrize("piece_bytes", [7, 100, 1000])
def test_large_file_is_split_on_record_boundaries(spark, tmp_path, piece_bytes):
    rows = [
        ticket(f"T{number}", initial_message='é "x"\n,\r\n' * number + "end")
        for number in range(40)
    ]
    write_files(tmp_path, {"raw/large.csv": "\N{BYTE ORDER MARK}\n" + csv_text(*rows)})
    chunks = read_objects(
        list_objects(spark, str(tmp_path)), str(tmp_path), piece_bytes=piece_bytes
    )
    assert chunks.count() > 10
    assert_same_rows(read_records(chunks.select("content")), tickets(spark, *rows))


@pytest.mark.parametrize(
    ("seed", "piece_bytes"), [(0, 1), (2_696_847_715, 5), (549_364_067, 23)]
)
def test_splitting_preserves_records_with_malformed_quotes(
    spark, tmp_path, seed, piece_bytes
):
    # The files are deliberately malformed: stray, doubled and unclosed quotes can appear anywhere, including headers.
    rng, root = random.Random(seed), str(tmp_path)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        '27" é',
        "\N{BYTE ORDER MARK}",
    ]
    headers = ["a,b\n", '\N{BYTE ORDER MARK}"a\n",b"c\r\n', 'a,27" b\n', ""]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(60)))
        for _ in range(150)
    ]
    write_files(
        root,
        {
            f"raw/{n}": gzip.compress(text.encode()) if n % 3 == 0 else text
            for n, text in enumerate(texts)
        },
    )

    def collect_records(chunks):
        records_by_file = defaultdict(list)
        records_col = grammar.records(F.col("content"))
        for key, _, header_and_records in sorted(
            collect_rows(chunks.select("object_key", "start", records_col))
        ):
            for record in header_and_records[1:]:
                records_by_file[key, header_and_records[0]].append(record)
        return records_by_file

    listing = list_objects(spark, root)
    readable_keys = values(listing.where("problem IS NULL"), "object_key")
    unsplit_files = [
        (key, 0, texts[int(key.removeprefix("raw/"))]) for key in readable_keys
    ]
    expected = collect_records(
        make_df(spark, unsplit_files, "object_key string, start long, content string")
    )
    assert len(readable_keys) > 130
    assert (
        collect_records(
            read_zone(listing, root, "raw/", lambda files: files, piece_bytes)
        )
        == expected
    )
    assert (
        collect_records(read_zone(listing, root, "raw/", lambda files: files))
        == expected
    )


def test_unbalanced_quote_does_not_extend_header_to_entire_large_file(spark, tmp_path):
    lines = "more text\n" * HEAD_BYTES
    write_files(
        tmp_path,
        {"raw/stray": f'a 27" screen\n{lines}', "raw/unclosed": f'"a note\n{lines}'},
    )
    expected = [
        ("raw/stray", b'a 27" screen\n', None),
        ("raw/unclosed", b"", "the header does not end"),
    ]
    assert_same_rows(
        list_objects(spark, str(tmp_path))["object_key", "head", "problem"], expected
    )


def test_read_fails_if_file_grew_after_listing(spark, tmp_path):
    write_files(tmp_path, {"raw/a.csv": "a\n1"})
    listing = list_objects(spark, str(tmp_path))
    write_files(tmp_path, {"raw/a.csv": "a\n123"})
    with pytest.raises(PythonException, match="written again"):
        read_objects(listing, str(tmp_path)).collect()


def test_failed_rewrite_keeps_original_and_removes_temp_files(spark, tmp_path):
    write_files(tmp_path, {"raw/a": "old"})
    # The null text deliberately makes the temp file write fail.
    parts = make_df(
        spark, [("raw/a", b"new"), ("raw/a", None)], "object_key string, text binary"
    )
    with pytest.raises(PythonException):
        rewrite_objects(
            parts.withColumn("compressed", F.lit(False)), [], str(tmp_path), "drafts"
        )
    assert [file.read_text() for file in tmp_path.rglob("*") if file.is_file()] == [
        "old"
    ]


def test_commit_is_idempotent_but_fails_if_temp_file_is_lost(tmp_path):
    write_files(tmp_path, {"raw/a": "old", "raw/b": "old"})
    store = StoreFiles(f"file:{tmp_path}")
    ((key, temp_file, size),) = store.rewrite(
        [{"object_key": "raw/a", "compressed": False, "text": b"newer"}], "drafts"
    )
    assert (tmp_path / key).read_text() == "old"
    for _ in range(2):
        assert list(store.commit(key, temp_file, size)) == [(key,)]
        assert (tmp_path / key).read_text() == "newer"
    with pytest.raises(OSError, match="is gone"):
        list(store.commit("raw/b", temp_file, size))


def test_keys_are_url_decoded_unless_malformed(spark):
    cases = {
        "a+b%2Bc": "a b+c",
        "%C3%a9": "é",
        "%2520": "%20",
        "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
    }
    cases |= {key: key for key in ("a+100%", "%zz+", "%-1", "%C3+")}
    keys = make_df(spark, zip(cases), "key string")
    assert_same_rows(keys.select("key", decode_key(F.col("key"))), cases.items())


def test_routes_each_notification_record(spark):
    # All payloads are synthetic, and these are deliberately malformed.
    unreadable = ["[]", "{", "{} x"]
    payloads = [
        make_s3_notification("raw/a+b.csv", "RAW/a.csv"),
        '{"Records": [{}]}',
        '{"Records": []}',
        "{}",
        *unreadable,
    ]
    routed = route_notifications(
        messages(
            spark, *(make_message(number, text) for number, text in enumerate(payloads))
        )
    )
    expected = [
        (0, 1, "raw/a+b.csv", "process"),
        (0, 2, "RAW/a.csv", "skip"),
        (1, 1, None, "invalid"),
        *((number, 0, None, "unreadable") for number in (4, 5, 6)),
    ]
    assert_same_rows(
        routed.select("event_id", "record_no", "object_key", "action"), expected
    )


def test_notification_must_be_single_json_object_with_object_records(spark):
    # These payloads are deliberately malformed variants of a valid notification.
    valid = make_s3_notification("raw/a.csv")
    trailing_data = [
        valid + suffix for suffix in (',"x":1', ",{}", "]", ',{"closing mark":""}]')
    ]
    double_encoded = json.dumps(
        {"Records": [json.dumps(json.loads(valid)["Records"][0])]}
    )
    payloads = [
        *trailing_data,
        double_encoded,
        f" {valid}\n",
        valid.replace('"bucket"', '"bucket": 1, "bucket"'),
    ]
    routed = route_notifications(
        messages(
            spark, *(make_message(number, text) for number, text in enumerate(payloads))
        )
    )
    assert_same_rows(
        routed["event_id", "action"],
        enumerate(["unreadable"] * 4 + ["invalid", "process", "process"]),
    )
