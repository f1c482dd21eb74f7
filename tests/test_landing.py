"""Tests for landing area listings and limits on which objects a notification can access."""

import pyarrow as pa
import pytest

from quayside.operators.notifications import summarize_deliveries
from quayside.plans.audits import list_landed_files
from quayside.plans.previews import file_load_status
from quayside.sources import listing
from quayside.sources.landing import Buckets
from quayside.sources.notifications import read_notifications
from quayside.sources.store import FileSystemCache
from tests.support import (
    SONG_CSV_SCHEMA,
    collect_multiset,
    make_notification_body,
    day,
    create_df,
    make_event_record,
    collect_rows,
    make_songs_csv,
)

KEYS = ["_a.csv", ".b", "2024/é +%20[1]{*}.csv", "x@y~,z", "plain"]


def test_bucket_lists_hidden_nested_and_empty_files(dock):
    bucket = dock.put({**dict.fromkeys(KEYS, "é"), "empty": ""}, at=day(2))
    expected = {("in", key, 2, day(2)) for key in KEYS} | {("in", "empty", 0, day(2))}
    assert set(collect_multiset(list_landed_files(bucket))) == expected


def test_versioned_folder_accepts_any_key_and_lists_latest_upload(dock):
    keys = [*KEYS, "", "../up", "a//b/", "a:b\n", "long" + "é" * 500]
    dock.land(dict.fromkeys(keys, "newer"), at=day(2, microseconds=1))
    dock.land(dict.fromkeys(keys, "old"), at=day(2))
    expected = {("in", key, 5, day(2, microseconds=1)) for key in keys}
    assert set(collect_multiset(list_landed_files(dock.landing))) == expected
    assert dock.landing.files().describe().count() == 2 * len(keys)


def test_load_status_includes_empty_uploads(dock):
    files = {"_a": make_songs_csv("a"), "pop_empty": ""}
    dock.land(files)
    for landing in (dock.landing, dock.put(files)):
        status_df = file_load_status(landing.files(), dock.table, SONG_CSV_SCHEMA)
        assert set(collect_multiset(status_df, "language_category", "n_rows")) == {
            ("", 1),
            ("pop", 0),
        }


def test_flat_bucket_listing_is_paginated(dock, monkeypatch):
    monkeypatch.setattr(listing, "_PAGE_ENTRIES", 3)
    assert dock.put(dict.fromkeys("abcdefghij", "")).uploads().count() == 10


def test_provided_inventory_replaces_bucket_listing(spark, dock):
    listed_bucket = dock.put({"a": make_songs_csv("a"), "b": make_songs_csv("b")})
    inventory_df = list_landed_files(listed_bucket).filter("object_key = 'a'")
    inventory_bucket = Buckets(spark, dock.path("store") + "/", ["in"], inventory_df)
    assert collect_rows(inventory_bucket.uploads()) == collect_rows(
        listed_bucket.uploads().filter("object_key = 'a'")
    )


def test_versioned_folder_lookup_lists_only_requested_objects(spark, dock):
    for _ in range(2):
        dock.land(dict.fromkeys(KEYS, ""))
    requested_df = create_df(
        spark, [("in", "plain"), ("in", None)], "bucket_name string, object_key string"
    )
    assert collect_multiset(dock.landing.uploads(requested_df), "object_key") == {
        ("plain",): 2
    }


def test_reads_one_delivery_per_file_and_rejects_json_injection(spark, dock):
    message = make_notification_body(make_event_record("a"))
    # Synthetic payloads that close the parser's JSON wrapper early and forge its validation field.
    forged_bodies = [
        f'{message}],"{field}":{len(message) + 15}}}' for field in ("length", "digest")
    ]
    dock.put(
        {
            "1.json": message,
            "2.json": "",
            "_3.json": message,
            "4": forged_bodies[0],
            "5": forged_bodies[1],
        }
    )
    summary_df = summarize_deliveries(read_notifications(spark, dock.path("store/in")))
    assert collect_multiset(summary_df, "status") == {("ok",): 2, ("unreadable",): 3}


def test_session_s3_config_propagates_to_executors(spark):
    # Dummy credentials and endpoints; no connection is made.
    session = spark.newSession()
    session.conf.set("fs.s3a.access.key", "made-up-id")
    session.conf.set("fs.s3a.secret.key", "made-up-secret")
    session.conf.set("fs.s3a.endpoint", "all.invalid")
    session.conf.set("fs.s3a.endpoint.region", "nowhere-1")
    session.conf.set("fs.s3a.bucket.in.endpoint", "own.invalid")

    def get_s3_options(batches, stores):
        file_system, path = stores.locate("s3a://in/a b.csv")
        options = file_system.__reduce__()[1][0]
        option_names = ["access_key", "secret_key", "endpoint_override", "region"]
        yield pa.record_batch({"value": [path, *map(options.get, option_names)]})

    actual = collect_rows(
        FileSystemCache.map(session.range(0, 1, 1, 1), get_s3_options, "value string")
    )
    expected = [
        "in/a b.csv",
        "made-up-id",
        "made-up-secret",
        "own.invalid",
        "nowhere-1",
    ]
    assert [value for (value,) in actual] == expected


def test_object_lookup_is_restricted_to_allowed_buckets(spark, dock):
    dock.put({"private.csv": "x"}, bucket="other")
    bucket = dock.put({"a.csv": "x", "b.csv": "x", "folder/c.csv": "x"})
    # Synthetic malicious names, including path traversal attempts.
    requested_objects = [
        ("in", "a.csv"),
        ("in", "folder"),
        ("in", "a.csv/below"),
        ("in", "x" * 300),
        ("in", "../other/private.csv"),
        ("other", "private.csv"),
        ("in/../other", "private.csv"),
        ("in", None),
    ]
    uploads_df = bucket.uploads(
        create_df(spark, requested_objects, "bucket_name string, object_key string")
    )
    assert collect_multiset(uploads_df, "bucket_name", "object_key") == {
        ("in", "a.csv"): 1
    }


def test_rejects_buckets_from_different_stores(spark, dock):
    with pytest.raises(ValueError, match="one store"):
        Buckets.at(spark, dock.path("one/in"), dock.path("two/in"))


def test_missing_bucket_raises_file_not_found(spark, dock):
    with pytest.raises(FileNotFoundError):
        Buckets.at(spark, dock.path("nowhere")).uploads()
