"""Tests for column transformations and for parsing object keys and event fields."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quayside.functions import objects
from quayside.functions.columns import row_digest, row_hash
from quayside.functions.csv_text import clean_name
from quayside.functions.json_text import is_json_object
from quayside.operators import columns
from tests.support import collect_multiset, day, create_df, collect_rows

CLEANED_COLUMN_NAMES = {
    '  "Mass (kg)"': "Mass__kg_",
    "Part Name": "Part_Name",
    "a.b": "a.b",
    '\ta"b': '\ta"b',
}

# Inputs and expected outputs for each string function. Some inputs are intentionally malformed.
EXPECTED_RESULTS = {
    objects.key_category: {
        "folk_top_100.csv": "folk",
        "plain.csv": "plain.csv",
        "2024/Folk_a.csv": "2024/Folk",
        "raw_data/folk_a.csv": "raw",
        "_a.csv": "",
        None: None,
    },
    objects.decoded_key: {"a+b%2B%C3%A9": "a b+é", "100%+x": "100%+x"},
    objects.event_instant: {
        "2024-06-01T00:00:01.350Z": day(1, milliseconds=1350),
        "2024-06-31T00:00:00.000Z": None,
        "2024-06-01T24:00:00.000Z": None,
        "2024-06-01T00:00:00Z": None,
        "2024-06-01T00:00:00.000Z\n": None,
    },
    clean_name: CLEANED_COLUMN_NAMES,
    is_json_object: {
        ' {"a": [1, {"b": null}]}\n': True,
        '{"error": "x", "length": 1}': True,
        **dict.fromkeys([None, "", "null", "7", '"x"', '""', "[{}]"], False),
        **dict.fromkeys(["{}{}", "{},{}", "{} x", "{}]}", '{"a": 1'], False),
        **dict.fromkeys(
            ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": "\n"}'], False
        ),
    },
}


@pytest.mark.parametrize("function", EXPECTED_RESULTS)
def test_string_functions_return_expected_results(spark, settings, function):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    input_df = create_df(
        spark, [(text,) for text in EXPECTED_RESULTS[function]], "text string"
    )
    assert (
        dict(collect_rows(input_df, "text", function(F.col("text"))))
        == EXPECTED_RESULTS[function]
    )


def test_sequencers_of_any_length_sort_numerically(spark):
    expected_order = ["not hex", "000", "9", "00a", "B", "10", "f" * 40, "1" + "0" * 40]
    events_df = create_df(
        spark, [(text,) for text in reversed(expected_order)], "sequencer string"
    )
    sorted_df = events_df.orderBy(objects.sequence_number(F.col("sequencer")))
    assert [text for (text,) in collect_rows(sorted_df)] == expected_order


def test_row_hashes_distinguish_near_duplicates(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
        ("null", None),
    ]
    rows = [
        (*pair, timestamp)
        for pair in pairs
        for timestamp in (day(1), day(1, microseconds=1))
    ]
    df = create_df(spark, rows * 2, "a string, b string, at timestamp")
    for hash_col in (row_digest(df.schema), row_hash(df.columns)):
        assert list(collect_multiset(df, hash_col).values()) == [2] * len(rows)


def test_sanitize_columns_cleans_names_and_rejects_collisions(spark):
    raw_df = spark.range(1).select(
        *(F.lit(1).alias(name) for name in CLEANED_COLUMN_NAMES)
    )
    assert columns.sanitize_columns(raw_df).columns == list(
        CLEANED_COLUMN_NAMES.values()
    )
    with pytest.raises(ValueError, match="part_name"):
        columns.sanitize_columns(raw_df.withColumn("part_name", F.lit(1)))


def test_columns_are_dropped_and_renamed_by_exact_name(spark):
    df = create_df(spark, [], "_c0 int, Name string, `a.b` int")
    assert columns.drop_columns(df, "_c0", "name", "absent").columns == ["Name", "a.b"]
    assert columns.rename_index(df).columns == ["row_id", "Name", "a.b"]


def test_filter_equals_is_exact_and_never_matches_null(spark):
    df = create_df(spark, [("pop",), ("pop ",), ("Pop",), (None,)], "`a.b` string")
    assert collect_rows(columns.filter_equals(df, "a.b", "pop")) == [("pop",)]
    assert collect_rows(columns.filter_equals(df, "a.b", None)) == []


def test_naive_ingest_time_is_treated_as_utc(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    tagged_df = columns.tag_category(spark.range(1), "pop")
    assert collect_rows(columns.stamp_ingest_time(tagged_df, datetime(2024, 6, 1))) == [
        (0, "pop", day(1))
    ]
