"""Tests for loads triggered by job arguments or event notifications."""

import json
from dataclasses import astuple

import pytest

from quayside.plans import triggered
from quayside.plans.loads import ingest_pending
from quayside.schemas import JOB_RUN_SCHEMA
from quayside.sources.table import LoadResult
from tests.support import (
    SONG_CSV_SCHEMA,
    collect_multiset,
    make_notification_body,
    day,
    create_deliveries_df,
    create_df,
    make_event_record,
    collect_rows,
    make_songs_csv,
)

BUCKET_JSON = '{"name": "in"}'


def make_object_descriptor(key):
    return json.dumps({"key": key, "size": 1})


def test_run_job_creates_table_then_appends(dock):
    bucket = dock.put(
        {"pop_a.csv": make_songs_csv("a"), "pop_b c.csv": make_songs_csv("b")}
    )

    def run(key, **options):
        return triggered.run_job(
            bucket, dock.table, BUCKET_JSON, key, layout=SONG_CSV_SCHEMA, **options
        )

    assert run(make_object_descriptor("pop_a.csv")) == LoadResult(True, 1, 1)
    assert run(make_object_descriptor("pop_b+c.csv"), decode_keys=True) == LoadResult(
        False, 1, 2
    )
    with pytest.raises(FileNotFoundError):
        run(make_object_descriptor("pop_b+c.csv"))
    with pytest.raises(ValueError, match="JSON object"):
        run("pop_a.csv")
    assert dock.titles() == ["a", "b"]


def test_ingest_job_runs_reports_and_retries_failures_without_reloading_successes(
    spark, dock
):
    dock.land({"pop_a": make_songs_csv("a")})
    runs = [
        *[(1, day(5), BUCKET_JSON, make_object_descriptor("pop_a"))] * 2,
        (2, day(6), BUCKET_JSON, make_object_descriptor("pop_a")),
        (3, day(6), BUCKET_JSON, make_object_descriptor("pop_b")),
        (4, day(6), "in", make_object_descriptor("pop_a")),
    ]

    def ingest_runs():
        runs_df = create_df(spark, runs, JOB_RUN_SCHEMA)
        failures_path = dock.path("failures")
        triggered.ingest_job_runs(
            runs_df, dock.landing, dock.table, failures_path, layout=SONG_CSV_SCHEMA
        )

    ingest_runs()
    failed_runs = collect_multiset(dock.read("failures"), "run_id", "status")
    assert failed_runs == {(3, "not_found"): 1, (4, "bad_arguments"): 1}
    dock.land({"pop_b": make_songs_csv("b")})
    ingest_runs()
    stored_rows = collect_multiset(dock.read(), "title", "ingest_datetime")
    assert stored_rows == {("a", day(5)): 1, ("a", day(6)): 1, ("b", day(6)): 1}
    assert collect_multiset(dock.read("failures"), "run_id", "status") == failed_runs
    assert ingest_pending(dock.landing, dock.table, layout=SONG_CSV_SCHEMA) == []


def test_single_and_batch_event_handlers_return_same_outcomes(spark, dock):
    bucket = dock.put({"_a [1]%.csv": make_songs_csv("a", "b"), "empty": ""})
    valid_body = make_notification_body(
        make_event_record("_a [1]%.csv"), make_event_record("empty")
    )
    # The second message is intentionally truncated.
    bodies = [
        make_notification_body(make_event_record("missing")),
        valid_body[:-2],
        valid_body,
        None,
        make_notification_body(make_event_record("empty")),
        valid_body,
    ]
    single_outcomes = [
        triggered.handle_upload_event(bucket, dock.table, body, layout=SONG_CSV_SCHEMA)
        for body in bodies
    ]
    assert [(outcome.status, outcome.table_rows) for outcome in single_outcomes] == [
        *[("not_found", 0), ("bad_event", 0), ("loaded", 2)],
        *[("bad_event", 2), ("loaded", 2), ("loaded", 4)],
    ]
    deliveries_df = create_deliveries_df(spark, *bodies)
    batch_table_path = dock.path("other")
    batch_outcomes = collect_rows(
        triggered.handle_upload_events(
            deliveries_df, bucket, batch_table_path, layout=SONG_CSV_SCHEMA
        )
    )
    assert [row[1:] for row in sorted(batch_outcomes)] == list(
        map(astuple, single_outcomes)
    )
    assert dock.titles() == dock.titles("other") == ["a", "a", "b", "b"]
    assert ingest_pending(bucket, dock.table, layout=SONG_CSV_SCHEMA) == []


def test_run_jobs_snapshots_table_state_before_last_load(spark, dock):
    dock.store("old")
    bucket = dock.put({"a": make_songs_csv("a"), "b": make_songs_csv("b")}, at=day(30))
    keys = ["b", "a", "a", "b", "missing"]
    rows = [
        (run_id, day(2), BUCKET_JSON, make_object_descriptor(key))
        for run_id, key in enumerate(keys)
    ]
    runs_df = create_df(spark, rows, JOB_RUN_SCHEMA)
    for expected_rows_added in (4, 0):
        result = triggered.run_jobs(
            runs_df, bucket, dock.table, dock.path("failures"), layout=SONG_CSV_SCHEMA
        )
        assert result == LoadResult(False, expected_rows_added, 5)
        assert dock.titles("ReadOnly__songs") == ["a", "a", "b", "old"]
        assert collect_rows(dock.read("failures"), "run_id") == [(4,)]


def test_ingest_missed_files_loads_only_files_skipped_by_handler(spark, dock):
    bucket = dock.put(
        {
            f"pop_{name}": make_songs_csv(name)
            for name in ("first", "second", "a b", "lost")
        }
    )
    message = make_notification_body(
        make_event_record("pop_first"), make_event_record("pop_second")
    )
    deliveries_df = create_deliveries_df(
        spark,
        message,
        message,
        make_notification_body(make_event_record("pop_a+b")),
        None,
    )
    triggered.ingest_on_notification(
        deliveries_df, bucket, dock.table, dock.path("failures"), layout=SONG_CSV_SCHEMA
    )
    assert dock.titles() == ["first", "first"]
    assert set(collect_multiset(dock.read("failures"), "delivery_id")) == {(2,), (3,)}

    for _ in range(2):
        triggered.ingest_missed_files(
            deliveries_df,
            bucket,
            dock.table,
            dock.path("missed"),
            layout=SONG_CSV_SCHEMA,
        )
    assert dock.titles() == ["a b", "first", "first", "lost", "second"]
    assert dock.read("missed").count() == 3


def test_ingest_notified_reads_only_notified_files_and_loads_each_once(
    spark, dock, caplog
):
    # Opening this corrupt gzip file would log a warning.
    bucket = dock.put({"pop_a": make_songs_csv("a"), "pop_broken.gz": b"\x1f\x8b\x08"})
    records = [
        make_event_record("pop_a"),
        make_event_record("pop_x"),
        make_event_record("pop_broken.gz", "ObjectTagging:Put"),
    ]
    deliveries_df = create_deliveries_df(
        spark, make_notification_body(*records), make_notification_body(*records)
    )
    for _ in range(2):
        triggered.ingest_notified(
            deliveries_df,
            bucket,
            dock.table,
            dock.path("missing"),
            layout=SONG_CSV_SCHEMA,
        )
    assert dock.titles() == ["a"]
    assert collect_multiset(dock.read("missing"), "object_key", "status") == {
        ("pop_x", "not_found"): 1
    }
    assert "unpacked" not in caplog.text
