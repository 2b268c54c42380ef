"""Tests for CSV parsing. All files are synthetic, and several are deliberately malformed."""

import csv
import io
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import (
    csv_text,
    make_df,
    write_files,
    ticket,
    tickets,
    upload,
    uploads,
    values,
)
from tests.compare import assert_same_rows, get_executed_plan
from ticketmill.functions.csv_text import unescape
from ticketmill.plans.queries import csv_scan
from ticketmill.quality.uploads import check_headers, find_bad_records
from ticketmill.schema import TICKET_COLUMNS
from ticketmill.sources.csv_files import QUOTED_TEXT_OPTIONS, infer_csv_schema, read_csv
from ticketmill.sources.csv_records import read_records, split_records
from ticketmill.sources.csv_schemas import infer_schema_per_file, infer_merged_schema

record_strategy = st.lists(st.text('a,"\\ \r\né🙂', max_size=6), min_size=1, max_size=5)
file_strategy = st.tuples(
    st.lists(record_strategy, max_size=6),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def files(spark, *contents):
    return make_df(spark, enumerate(contents), "file_no int, content string")


def read(spark, content, schema="a string, b string"):
    return read_records(files(spark, content), StructType.fromDDL(schema)).drop(
        "file_no"
    )


@given(st.lists(file_strategy, min_size=20, max_size=40))
def test_round_trips_csv_writer_output(spark, file_specs):
    buffers = [io.StringIO() for _ in file_specs]
    for buffer, (records, quoting) in zip(buffers, file_specs):
        csv.writer(buffer, quoting=quoting).writerows(records)
    records_df = split_records(
        files(spark, *(buffer.getvalue() for buffer in buffers)), keep_header=True
    )
    expected = [
        (file_no, *record)
        for file_no, (records, _) in enumerate(file_specs)
        for record in enumerate(records)
    ]
    assert_same_rows(
        records_df.select("file_no", "record_no", F.transform("fields", unescape)),
        expected,
    )


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        pytest.param("", [], id="empty"),
        pytest.param("a,b", [], id="header only"),
        pytest.param(
            '\N{BYTE ORDER MARK}"B",A\r\n1,2\r\n',
            [("2", "1")],
            id="marked and reordered",
        ),
        pytest.param(
            "\n\r\na,b\n\n1,2\n\r\n3,4", [("1", "2"), ("3", "4")], id="empty lines"
        ),
        pytest.param(
            "a,x,a\n1,2,3", [("1", None)], id="repeated, unknown and absent names"
        ),
        pytest.param("a,b\n1\n1,2,3", [("1", None), ("1", "2")], id="short and long"),
        pytest.param('a,b\n,""\nNA, ', [(None, None), ("NA", " ")], id="nulls"),
        pytest.param(
            'a,b\n5" disk,x\n1,2', [('5" disk', "x"), ("1", "2")], id="stray quote"
        ),
    ],
)
def test_maps_fields_to_columns_by_header_name(spark, content, expected):
    assert_same_rows(read(spark, content), expected)


def test_very_long_field_is_read_intact(spark):
    log = 'line "one", C:\\temp\\\r\n' * 100_000
    records_df = read_records(
        files(spark, csv_text(ticket(initial_message=log), ticket("T2")))
    )
    assert values(records_df, "initial_message") == ["It broke", log]


def test_numeric_parsing_is_strict(spark):
    cases = {
        "+4": (4, 4.0),
        "-007": (-7, -7.0),
        "4.0": (None, 4.0),
        "2147483648": (None, 2147483648.0),
        "NaN": (None, math.nan),
        **dict.fromkeys([" 4", "4d", "0x4", "nan", "Infinity", "four"], (None, None)),
    }
    content = "\n".join(["a,b,c", *(f"{text},{text},{text}" for text in cases)])
    assert_same_rows(
        read(spark, content, "a string, b int, c double"),
        [(text, *cases[text]) for text in cases],
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = [
        ("int", "1", "-2147483648", '""'),
        ("bigint", "1", "2147483648"),
        ("double", "1", "9223372036854775808"),
        ("double", "1e3", ".5", "NaN"),
        ("date", "2024-02-29"),
        (
            "timestamp",
            "2024-02-29",
            "2024-03-01 10:00:00.25+02:00",
            "2024-03-01T10:00:00Z",
        ),
        ("boolean", "TRUE", "false"),
        ("string", "2023-02-29"),
        ("string", "1", "true"),
        ("string", " 1"),
        ("string",),
    ]
    schemas_df = infer_schema_per_file(
        files(spark, *("\n".join(["X", *texts]) for _, *texts in cases)), "file_no"
    )
    assert_same_rows(
        schemas_df, [(file_no, 1, "x", case[0]) for file_no, case in enumerate(cases)]
    )


def test_merged_schema_is_compatible_with_all_files(spark):
    schema_df = infer_merged_schema(
        files(spark, "a,b\n1,2\n,3", "B,a,c,a\nword,1.5,,no"), "file_no"
    ).drop("column_no")
    assert_same_rows(
        schema_df,
        [("a", "double", 2, 2, 2), ("b", "string", 2, 3, 2), ("c", "string", 1, 0, 0)],
    )


def test_header_check_reports_column_mismatches(spark):
    header = ",".join(["note", *TICKET_COLUMNS[:1:-1], "note"])
    result_df = check_headers(
        uploads(spark, upload(1, "raw/a", header), upload(2, "raw/b", csv_text()))
    )
    expected = [
        (1, "raw/a", 20, "ticket_id,created_at", "note,note", True, False),
        (2, "raw/b", 20, "", "", False, True),
    ]
    assert_same_rows(result_df, expected)


def test_bad_records_keep_their_fields(spark):
    content = (
        csv_text(ticket(initial_message="two\nlines"), ticket(csat_score="4.0"))
        + '\n"a ""b""",c\n'
        + "," * 20
    )
    bad_records = (
        find_bad_records(uploads(spark, upload(1, "raw/a", content)))
        .orderBy("record_no")
        .collect()
    )
    assert [(row.record_no, row.reason) for row in bad_records] == [
        (2, "bad_number"),
        (3, "short"),
        (4, "long"),
    ]
    assert bad_records[1].fields == ['a "b"', "c"]


def test_csv_scan_uses_no_shuffle_or_python_udfs(spark, small_tables):
    assert not any(
        operator in get_executed_plan(csv_scan(spark, small_tables))
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_read_csv_follows_header_column_order(spark, tmp_path):
    row = ticket(initial_message='say "hi",\nok')
    write_files(
        tmp_path,
        {
            "a.csv": csv_text(
                row | {"team": "7"}, columns=["team", *TICKET_COLUMNS[::-1]]
            )
        },
    )
    result_df = read_csv(spark, str(tmp_path), **QUOTED_TEXT_OPTIONS)
    assert_same_rows(result_df.select(*TICKET_COLUMNS), tickets(spark, row))
    assert values(result_df, "team") == ["7"]


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.csv": "region,status\neu,open\n", "b.csv": "status,region\nopen,eu\n"},
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_infers_csv_export_schema(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.csv": "id,at,hours,score,unused\nT12,2024-03-01T10:20:30,2.5,4,\n"},
    )
    expected = "struct<id:string,at:timestamp,hours:double,score:int,unused:string>"
    assert infer_csv_schema(spark, str(tmp_path)).simpleString() == expected
