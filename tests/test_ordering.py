"""Test row numbering, running aggregates and as-of joins across ranges against naive results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators import history, ordering, skew
from quayside.operators.uploads import resolve_uploads
from tests.support import (
    SONG_TABLE_SCHEMA,
    collect_multiset,
    day,
    create_df,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def random_rows(size, *choices):
    rng = random.Random(7)
    return [tuple(map(rng.choice, choices)) for _ in range(size)]


def test_rows_are_numbered_by_code_point_with_nulls_first(spark):
    names = [None, "", "B", "a", "a", "a", "\uffe0", "\U0001f3b5"]
    rows = random_rows(300, names, [None, -1, 2, 2])
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    expected = [(position, *row) for position, row in enumerate(sorted_rows, start=1)]
    df = create_df(spark, rows, "name string, n int")
    assert sorted(collect_rows(ordering.number_rows(df, "name"))) == expected
    assert collect_rows(ordering.number_first_rows(df, 50, "name")) == expected[:50]


@pytest.mark.parametrize("per", [[], ["key"]])
@pytest.mark.parametrize(
    "running, plain", [(ordering.running_sum, F.sum), (ordering.running_max, F.max)]
)
def test_running_aggregates_match_builtin_window(spark, per, running, plain):
    keys = [None, None, None, "a", *["hot"] * 6, "z"]
    rows = random_rows(400, keys, [None, *range(60)], [None] * 30 + [-5, 1, 2, 9])
    df = create_df(spark, rows, "key string, at int, value int")
    window = Window.partitionBy(per).orderBy("at")
    expected = df.withColumn("so_far", plain("value").over(window))
    assert collect_multiset(
        running(df, {"so_far": F.col("value")}, ["at"], per)
    ) == collect_multiset(expected)


def test_resolve_uploads_returns_latest_upload_as_of_request_time(spark):
    keys = ["hot", "hot", "hot", "Hot", "rare"]
    times = [day(i) for i in range(1, 29)]
    uploads = [
        (i, "in", *row) for i, row in enumerate(random_rows(30, keys[:4], times[3:]))
    ]
    requests = [
        (i, "in", *row) for i, row in enumerate(random_rows(200, [*keys, None], times))
    ]

    def get_file_id_as_of(key, as_of):
        candidates = [
            (ts, file_id)
            for file_id, _, upload_key, ts in uploads
            if upload_key == key and ts <= as_of
        ]
        return max(candidates, default=(None, None))[1]

    key_schema = "bucket_name string, object_key string"
    resolved_df = resolve_uploads(
        create_df(spark, requests, f"request int, {key_schema}, asked timestamp"),
        create_df(spark, uploads, f"file_id bigint, {key_schema}, landed_at timestamp"),
        "asked",
    )
    expected = {
        (request_id, get_file_id_as_of(key, as_of)): 1
        for request_id, _, key, as_of in requests
    }
    assert collect_multiset(resolved_df, "request", "file_id") == expected


def test_history_reports_match_reference_implementation(spark):
    times = [day(1, minutes=i) for i in range(40)]
    rows = random_rows(
        300, ["hot", "hot", "hot", None, *"abcdefg"], [1], ["pop", ""], times
    )
    df = create_df(spark, rows, SONG_TABLE_SCHEMA)

    expected_ingest, expected_novelty = {}, {}
    for ts, category in {(row[3], row[2]) for row in rows}:
        load_rows = [row[:3] for row in rows if row[2:] == (category, ts)]
        prior_rows = [row[:3] for row in rows if row[3] < ts]
        new_row_count = sum(
            max(load_rows.count(row) - prior_rows.count(row), 0)
            for row in set(load_rows)
        )
        expected_novelty[ts, category, len(load_rows), new_row_count] = 1
        expected_ingest[
            ts,
            category,
            len(load_rows),
            sum(row[3] <= ts for row in rows),
            not prior_rows,
        ] = 1
    assert collect_multiset(history.load_novelty_report(df)) == expected_novelty
    assert collect_multiset(history.ingest_report(df)) == expected_ingest


@pytest.mark.parametrize("window_rows", [0, 100])
@pytest.mark.parametrize(
    "size, piece_rows",
    [(0, 1000), (300, 1000), (300, 10), (2000, 1000)],
    ids=["empty", "even", "hot", "repeats"],
)
def test_change_history_matches_reference_implementation(
    spark, monkeypatch, size, piece_rows, window_rows
):
    monkeypatch.setattr(ordering, "_WINDOW_ROWS", window_rows)
    monkeypatch.setattr(skew, "PIECE_ROWS", piece_rows)
    times = [None, *(day(1, minutes=i) for i in range(20))]
    titles = [*["hot"] * 4, None, "", *"aAbc"]
    rows = random_rows(size, titles, [None, 1, 2], ["pop", None], times)

    expected = {}
    for title, category in {(row[0], row[2]) for row in rows if row[0] is not None}:
        group_rows = [row for row in rows if (row[0], row[2]) == (title, category)]
        plays_by_time = {
            ts: plays
            for _, plays, _, ts in sorted(group_rows, key=lambda row: row[1] or 0)
        }
        runs = [
            list(run)
            for _, run in groupby(
                sorted(plays_by_time, key=times.index), plays_by_time.get
            )
        ]
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            valid_from = min(filter(None, run), default=None)
            expected[
                title,
                plays_by_time[run[0]],
                category,
                valid_from,
                next_run[0],
                len(run),
            ] = 1
    assert (
        collect_multiset(
            history.build_change_history(
                create_df(spark, rows, SONG_TABLE_SCHEMA), "title"
            )
        )
        == expected
    )
