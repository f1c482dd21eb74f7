"""Test CSV parsing, including exact round trips of random rows through a reference writer."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.csv_text import Quoting, field_value, first_line, split_fields
from quayside.operators.parsing import (
    profile_cell_errors,
    parse_and_validate,
    parse_by_position,
    build_string_schema,
)
from quayside.schemas import ARTIST_CSV_SCHEMA, INT, TEXT, build_schema
from quayside.sources.csv_files import CsvFiles
from tests.support import collect_multiset, create_df, collect_rows

ABC_SCHEMA = build_schema(
    a=INT, b=TEXT, c=ARTIST_CSV_SCHEMA["top_track_explicit"].dataType
)

# Synthetic lines, most deliberately malformed, mapped to their expected values and error reason.
PARSE_CASES = {
    "1,ok,True": (1, "ok", True, None),
    '+007,"a, \\"b\\"","fAlSe"': (7, 'a, "b"', False, None),
    '-2147483648,"",': (-2147483648, None, None, None),
    ', NULL "x" \\,': (None, ' NULL "x" \\', None, None),
    "2,a\uffffb,true": (2, "a\uffffb", True, None),
    "#3,a\x00b,true": (None, "a\x00b", True, "bad_value"),
    "\x003,a,true": (None, "a", True, "bad_value"),
    "2147483648,big,true": (None, "big", True, "bad_value"),
    "7.0,float,true": (None, "float", True, "bad_value"),
    " 8,padded,true": (None, "padded", True, "bad_value"),
    "٣,other digits,true": (None, "other digits", True, "bad_value"),
    "6,,1": (6, None, None, "bad_value"),
    "6,, true": (6, None, None, "bad_value"),
    "x,short": (None, "short", None, "field_count"),
    "5,long,true,": (5, "long", True, "field_count"),
    '4,"open, true': (4, "open, true", None, "field_count"),
    '4,"': (4, None, None, "field_count"),
    '4,"ends in a quote\\"': (4, 'ends in a quote"', None, "field_count"),
    "9,wide,true" + ",x" * 30_000: (9, "wide", True, "field_count"),
}


@pytest.fixture
def lines(spark):
    return create_df(spark, enumerate(PARSE_CASES), "number int, line string").coalesce(
        1
    )


def test_invalid_cell_becomes_null_without_dropping_row(lines):
    parsed_df = parse_by_position(lines, ABC_SCHEMA).orderBy("number")
    assert collect_rows(parsed_df, *ABC_SCHEMA.names) == [
        values[:3] for values in PARSE_CASES.values()
    ]


def test_malformed_line_retains_raw_text_and_error_reason(lines):
    validated_df = parse_and_validate(lines, ABC_SCHEMA).orderBy("number")
    expected = [(reason, reason and line) for line, (*_, reason) in PARSE_CASES.items()]
    assert collect_rows(validated_df, "reason", "raw_line") == expected


def test_error_profile_accounts_for_every_line(spark):
    rows = [("k", "1,a,yes"), ("k", 'x,b,""'), ("k", "2")]
    lines_df = create_df(spark, rows, "kind string, line string")
    assert set(collect_multiset(profile_cell_errors(lines_df, ABC_SCHEMA, "kind"))) == {
        ("k", "a", 2, 0, 1),
        ("k", "c", 0, 2, 1),
    }


def test_header_is_first_non_blank_line(spark):
    expected_headers = {
        "": None,
        "\ufeff": None,
        " \r\n\t": None,
        "\ufeff\n \r a,b \r\n1": " a,b ",
        "\n\ufeffa": "\ufeffa",
        "a\u2028b\x85c\nd": "a\u2028b\x85c",
    }
    files_df = create_df(
        spark, [(content,) for content in expected_headers], "content string"
    )
    assert (
        dict(collect_rows(files_df, "content", first_line(F.col("content"))))
        == expected_headers
    )


def test_long_field_is_not_truncated(spark):
    value = 'x,"' * 200_000
    for quoting in Quoting:
        files_df = create_df(
            spark, [(f"h\n1,{format_csv_value(value, quoting)}",)], "content string"
        )
        assert collect_rows(CsvFiles(files_df).typed(ABC_SCHEMA, quoting)) == [
            (1, value, None)
        ]


def format_csv_value(value, quoting, force_quotes=False):
    if force_quotes or value.startswith('"') or set(value) & set(",\r\n"):
        return '"' + value.replace('"', f'{quoting.value}"') + '"'
    return value


def cells(quoting):
    alphabet = 'a ,"\t\x00#é\U0001f3b5\uffff' + (
        "\\\r\n" if quoting is Quoting.DOUBLED else ""
    )
    return st.tuples(st.text(alphabet, max_size=5), st.booleans())


@pytest.mark.parametrize("quoting", Quoting)
@given(data=st.data(), ending=st.sampled_from(["\n", "\r\n", "\r", "\n\n"]))
def test_csv_round_trip_preserves_rows(spark, quoting, data, ending):
    rows = data.draw(
        st.lists(st.tuples(*[cells(quoting)] * 3), min_size=40, max_size=60)
    )
    records = [
        ",".join(
            format_csv_value(text, quoting, force_quotes) for text, force_quotes in row
        )
        for row in rows
    ]
    expected = [tuple(text or None for text, _ in row) for row in rows]

    files = CsvFiles(
        create_df(spark, [(ending.join(["x,y,z", *records]),)], "content string")
    )
    assert collect_rows(files.typed(build_string_schema("abc"), quoting)) == expected

    fields = split_fields(F.col("record"), quoting)
    values = F.transform(fields, lambda field: field_value(field, quoting))
    parsed_rows = collect_rows(
        create_df(spark, [(record,) for record in records], "record string"), values
    )
    assert [tuple(row) for (row,) in parsed_rows] == expected
