"""Tests for audit reports on a landing area of plain files."""

import pytest

from quayside.plans import audits
from tests.support import (
    SONG_CSV_SCHEMA,
    collect_multiset,
    make_notification_body,
    day,
    create_deliveries_df,
    make_event_record,
    collect_rows,
    make_songs_csv,
)


@pytest.fixture
def bucket(dock):
    dock.put({"pop_a": make_songs_csv("a"), "pop_b": ",plays,name\n0,1,x\n"}, at=day(1))
    return dock.put({"folk_a": make_songs_csv("a")}, at=day(2))


def test_detects_duplicate_upload_under_different_key(bucket):
    duplicates_df = audits.duplicate_uploads(bucket)
    actual = collect_rows(
        duplicates_df, "object_key", "first_object_key", "same_category"
    )
    assert actual == [("folk_a", "pop_a", False)]


def test_reports_header_drift(bucket):
    report_df = audits.header_drift_report(bucket, SONG_CSV_SCHEMA)
    differences = collect_multiset(
        report_df, "n_files", "missing_names", "misplaced_names", "unknown_names"
    )
    assert set(differences) == {(2, "", "", ""), (1, "title", "plays", "name")}


def test_counts_unparsable_cells(bucket):
    profile_df = audits.cell_error_profile(bucket, SONG_CSV_SCHEMA)
    assert collect_rows(profile_df.filter("n_unparsable > 0")) == [
        ("pop", "plays", 1, 0, 1)
    ]


def test_reconciles_uploads_with_notifications(spark, bucket):
    deliveries_df = create_deliveries_df(
        spark,
        make_notification_body(
            make_event_record("pop_a"),
            make_event_record("pop_b"),
            make_event_record("pop_c"),
        ),
    )
    assert dict(
        collect_rows(
            audits.reconcile_landing(bucket, deliveries_df), "object_key", "status"
        )
    ) == {
        "pop_a": "matched",
        "pop_b": "matched",
        "pop_c": "missing",
        "folk_a": "unannounced",
    }
