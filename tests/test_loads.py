"""Tests for loading an entire landing area, with and without validation."""

from datetime import UTC, datetime

import pytest

from quayside.operators.columns import SchemaMismatch
from quayside.plans import checked, loads, merges, previews
from quayside.sources.table import LoadResult
from tests.support import (
    SONG_CSV_SCHEMA,
    collect_multiset,
    day,
    get_physical_plan,
    collect_rows,
    make_songs_csv,
)


def test_load_casts_types_and_adds_category_and_ingest_time(dock):
    bucket = dock.put(
        {"pop_top_10.csv": make_songs_csv("a", "a"), "2024/folk": ",t,p\nx,b,many\n"}
    )
    result = loads.ingest_files(bucket, dock.table, layout=SONG_CSV_SCHEMA, at=day(3))
    assert result == LoadResult(first_load=True, rows_added=3, table_rows=3)
    assert collect_multiset(dock.read()) == {
        ("a", 1, "pop", day(3)): 2,
        ("b", None, "2024/folk", day(3)): 1,
    }


def test_ingest_time_defaults_to_single_current_timestamp(dock):
    dock.land({"pop_a.csv": make_songs_csv("a"), "pop_b.csv": make_songs_csv("b")})
    start_time = datetime.now(UTC)
    loads.ingest_files(dock.landing, dock.table, layout=SONG_CSV_SCHEMA)
    [(ingest_time,)] = collect_multiset(dock.read(), "ingest_datetime")
    assert start_time <= ingest_time <= datetime.now(UTC)


def test_snapshot_preserves_pre_load_state_after_retry(dock):
    dock.store("old")
    dock.land({"pop_a.csv": make_songs_csv("old", "new")})
    results = [
        loads.ingest_files(
            dock.landing,
            dock.table,
            layout=SONG_CSV_SCHEMA,
            load_id="1",
            take_snapshot=True,
        )
        for _ in range(2)
    ]
    assert results == [LoadResult(False, 2, 3), LoadResult(False, 0, 3)]
    assert dock.titles() == ["new", "old", "old"]
    assert dock.titles("ReadOnly__songs") == ["old"]


def test_rejected_load_leaves_snapshot_unchanged(dock):
    dock.store("good")
    bucket = dock.put({"pop_a.csv": make_songs_csv("bad")})
    loads.ingest_files(bucket, dock.table, layout=SONG_CSV_SCHEMA, take_snapshot=True)
    with pytest.raises(SchemaMismatch):
        loads.ingest_files(bucket, dock.table, take_snapshot=True)
    assert dock.titles("ReadOnly__songs") == ["good"]


@pytest.mark.parametrize(
    ("job", "third"),
    [
        (loads.ingest_files, None),
        (loads.ingest_new_rows, None),
        (checked.ingest_header_checked, "report"),
        (checked.ingest_by_header_name, "report"),
        (checked.ingest_with_quarantine, "report"),
        (merges.reload_category, "category"),
    ],
)
def test_ingest_pending_skips_uploads_loaded_by_other_jobs(dock, job, third):
    bucket = dock.put({"pop_a.csv": make_songs_csv("a"), "pop_empty": ""})
    extra_args = {None: [], "report": [dock.path("report")], "category": ["pop"]}[third]
    job(bucket, dock.table, *extra_args, layout=SONG_CSV_SCHEMA)
    assert loads.ingest_pending(bucket, dock.table, layout=SONG_CSV_SCHEMA) == []
    assert (
        loads.ingest_files(bucket, dock.table, layout=SONG_CSV_SCHEMA).table_rows == 2
    )


def test_ingest_new_rows_appends_multiset_difference_and_is_idempotent(dock):
    dock.store("a", "b")
    dock.land(
        {"pop_a.csv": make_songs_csv("a", "a", "a"), "folk_a.csv": make_songs_csv("b")}
    )
    results = [
        loads.ingest_new_rows(dock.landing, dock.table, layout=SONG_CSV_SCHEMA)
        for _ in range(2)
    ]
    assert [result.rows_added for result in results] == [3, 0]
    assert dock.titles() == ["a", "a", "a", "b", "b"]


def test_find_new_rows_prefilters_large_table(dock, monkeypatch, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(previews, "_LARGE_TABLE_BYTES", 1)
    dock.store("a", "b", None)
    dock.land({"pop_a.csv": make_songs_csv("a", "a", "", "c")})
    new_rows_df = previews.find_new_rows(
        dock.landing.files(), dock.table, SONG_CSV_SCHEMA
    )
    assert "LeftSemi" in get_physical_plan(new_rows_df)
    assert "EqualTo(language_category,pop)" in get_physical_plan(new_rows_df)
    assert collect_multiset(new_rows_df, "title") == {("a",): 1, ("c",): 1}


def test_ingest_new_rows_loads_all_rows_when_table_is_missing(dock):
    dock.land({"pop_a.csv": make_songs_csv("a", "a")})
    assert loads.ingest_new_rows(
        dock.landing, dock.table, layout=SONG_CSV_SCHEMA
    ) == LoadResult(True, 2)


def test_resumed_load_ingests_each_upload_exactly_once(dock):
    for day_of_month in (1, 2):
        dock.land(
            {"pop_a.csv": make_songs_csv("a"), "pop_empty.csv": ""},
            at=day(day_of_month),
        )

    def resume_load(**options):
        results = loads.ingest_pending(
            dock.landing, dock.table, layout=SONG_CSV_SCHEMA, **options
        )
        return [result.rows_added for result in results]

    assert resume_load(steps=2, stop_after=1) == [1]
    assert collect_multiset(dock.read(), "ingest_datetime") == {(day(1),): 1}
    assert (resume_load(), resume_load()) == ([1], [])
    assert collect_multiset(dock.read(), "ingest_datetime") == {
        (day(1),): 1,
        (day(2),): 1,
    }


SCHEMA_DRIFT_FILES = {
    "pop_fits.csv": '\ufeff"",title,"plays"\r\n0,a,1\r\n',
    "pop_swapped.csv": ",plays,title\n0,2,b\n",
    "pop_renamed.csv": ",Title,plays\n0,c,3\n",
    "pop_empty.csv": "",
}


def test_header_mismatch_rejects_entire_file(dock):
    checked.ingest_header_checked(
        dock.put(SCHEMA_DRIFT_FILES),
        dock.table,
        dock.path("files"),
        layout=SONG_CSV_SCHEMA,
    )
    assert dock.titles() == ["a"]
    assert set(
        collect_multiset(dock.read("files"), "object_key", "status", "rows_loaded")
    ) == {
        ("pop_fits.csv", "loaded", 1),
        ("pop_swapped.csv", "reordered", 0),
        ("pop_renamed.csv", "mismatch", 0),
        ("pop_empty.csv", "empty", 0),
    }


def test_ingest_by_header_name_handles_reordered_columns(dock):
    checked.ingest_by_header_name(
        dock.put(SCHEMA_DRIFT_FILES),
        dock.table,
        dock.path("out"),
        layout=SONG_CSV_SCHEMA,
    )
    assert set(collect_multiset(dock.read(), "title", "plays")) == {("a", 1), ("b", 2)}
    assert dict(collect_rows(dock.read("out"), "object_key", "missing_names")) == {
        "pop_renamed.csv": ["title"],
        "pop_empty.csv": ["title", "plays"],
    }


def test_malformed_lines_are_quarantined(dock):
    # The last two lines are intentionally malformed.
    dock.land({"pop_a.csv": ",title,plays\n0,a,\n1,b\nx,c,3\n"})
    checked.ingest_with_quarantine(
        dock.landing, dock.table, dock.path("aside"), layout=SONG_CSV_SCHEMA
    )
    assert dock.titles() == ["a"]
    assert set(
        collect_multiset(dock.read("aside"), "file_id", "reason", "raw_line")
    ) == {
        (1, "field_count", "1,b"),
        (1, "bad_value", "x,c,3"),
    }
