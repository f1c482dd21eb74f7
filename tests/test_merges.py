"""Tests for loads that replace existing rows: reloads, re-uploads, deletes and upserts."""

from quayside.plans import loads, maintenance, merges
from quayside.sources.table import RewriteResult
from tests.support import (
    SONG_TABLE_SCHEMA,
    SONG_CSV_SCHEMA,
    collect_multiset,
    make_notification_body,
    day,
    create_deliveries_df,
    create_df,
    make_event_record,
    make_songs_csv,
)


def test_reload_rewrites_only_target_category_files(dock):
    dock.store("other", category="Pop")
    other_category_files = dock.files()
    dock.store("stale")
    dock.land(
        {
            "pop_a.csv": make_songs_csv("superseded"),
            "Pop_a.csv": make_songs_csv("not asked for"),
        }
    )
    dock.land({"pop_a.csv": make_songs_csv("a", "a")}, at=day(2))
    for _ in range(2):
        merges.reload_category(dock.landing, dock.table, "pop", layout=SONG_CSV_SCHEMA)
        assert dock.titles() == ["a", "a", "other"]
    assert other_category_files < dock.files()


def test_reloading_sole_category_without_source_files_empties_table(dock):
    dock.store("stale")
    dock.land({"folk_a.csv": make_songs_csv("a")})
    merges.reload_category(dock.landing, dock.table, "pop", layout=SONG_CSV_SCHEMA)
    assert dock.titles() == []


def test_empty_reupload_clears_rows_and_stale_upload_is_ignored(dock):
    def ingest_and_get_titles(files, uploaded_at):
        dock.land(files, at=uploaded_at)
        merges.ingest_replace_reuploads(
            dock.landing, dock.table, layout=SONG_CSV_SCHEMA
        )
        return dock.titles()

    assert ingest_and_get_titles(
        {"pop_a": make_songs_csv("a"), "pop_b": make_songs_csv("b")}, day(1)
    ) == ["a", "b"]
    assert ingest_and_get_titles({"pop_a": ""}, day(3)) == ["b"]
    assert ingest_and_get_titles(
        {"pop_a": make_songs_csv("late"), "pop_b": make_songs_csv("c")}, day(2)
    ) == ["c"]


def test_removal_event_preserves_newer_upload(spark, dock):
    dock.land({"pop_a b": make_songs_csv("removed")}, at=day(1))
    dock.land({"pop_c": make_songs_csv("uploaded again")}, at=day(3))
    merges.ingest_replace_reuploads(dock.landing, dock.table, layout=SONG_CSV_SCHEMA)
    removal_events = [
        make_event_record(key, "ObjectRemoved:Delete", time=day(2))
        for key in ("pop_a+b", "pop_c")
    ]
    merges.apply_removals(
        create_deliveries_df(spark, make_notification_body(*removal_events)), dock.table
    )
    assert dock.titles() == ["uploaded again"]


def test_upsert_keeps_entire_latest_row(spark, dock):
    existing_rows = [
        ("kept", 5, "pop", day(9)),
        ("updated", 5, "pop", day(1)),
        ("tied", 5, "pop", day(2)),
    ]
    merges.upsert_rows(
        create_df(spark, existing_rows, SONG_TABLE_SCHEMA), dock.table, ["title"]
    )
    dock.land(
        {"pop_a": ",t,p\n0,kept,1\n1,updated,\n2,tied,6\n3,new,1\n4,,1\n"}, at=day(2)
    )
    merges.upsert_files(dock.landing, dock.table, layout=SONG_CSV_SCHEMA, key=["title"])
    expected = [("kept", 5), ("updated", None), ("tied", 6), ("new", 1)]
    assert collect_multiset(dock.read(), "title", "plays") == dict.fromkeys(expected, 1)


def test_upsert_rewrites_only_files_with_superseded_rows(spark, dock, many_tasks):
    def upsert(rows):
        batch_df = create_df(spark, rows, SONG_TABLE_SCHEMA)
        return merges.upsert_rows(batch_df, dock.table, ["language_category", "title"])

    rows = [(f"song {i}", 1, f"style {i % 4}", day(2)) for i in range(400)]
    upsert(rows)
    original_files = dock.files()
    assert len(original_files) == 8
    assert upsert([*rows[:100], ("song 7", 9, "style 3", day(1))]) == RewriteResult(
        0, 0
    )
    assert dock.files() == original_files
    assert upsert([*rows[:100], ("song 7", 9, "style 3", day(3))]).files_replaced == 1
    assert collect_multiset(dock.read(), "plays") == {(1,): 399, (9,): 1}


def test_reload_rewrites_at_most_half_of_files_after_mixed_load_and_compaction(
    spark, dock
):
    def reload_and_get_replaced_fraction(category):
        file_count = len(dock.files())
        result = merges.reload_category(
            bucket, dock.table, category, layout=SONG_CSV_SCHEMA
        )
        return result.files_replaced / file_count

    bucket = dock.put({f"style{i % 20}_{i}": make_songs_csv(i) for i in range(300)})
    for _ in range(3):
        loads.ingest_files(bucket, dock.table, layout=SONG_CSV_SCHEMA)
    assert reload_and_get_replaced_fraction("style0") <= 1 / 2
    total_bytes = sum(file.stat().st_size for file in dock.root.glob("songs/*.parquet"))
    maintenance.compact_table(spark, dock.table, total_bytes // 4)
    assert reload_and_get_replaced_fraction("style9") <= 1 / 2
