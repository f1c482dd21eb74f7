"""Tests for table snapshots, repairs and rewrites."""

from datetime import UTC, datetime, timedelta

import pytest

from quayside.operators import ordering
from quayside.plans import maintenance
from quayside.sources.table import overwrite_table, read_unshared_files, rewrite_table
from tests.support import (
    SONG_TABLE_SCHEMA,
    collect_multiset,
    day,
    create_df,
    collect_rows,
)

SNAPSHOT_NAME = "ReadOnly__songs"


def test_snapshot_refresh_copies_only_new_files(spark, dock):
    dock.store("a")
    maintenance.snapshot_table(spark, dock.table)
    (snapshot_file,) = (dock.root / SNAPSHOT_NAME).glob("*.parquet")
    original_mtime = snapshot_file.stat().st_mtime_ns

    dock.store("b")
    assert dock.titles(SNAPSHOT_NAME) == ["a"]
    assert maintenance.snapshot_table(spark, f"{dock.table}/") == dock.path(
        SNAPSHOT_NAME
    )
    assert dock.titles(SNAPSHOT_NAME) == ["a", "b"]
    assert snapshot_file.stat().st_mtime_ns == original_mtime


def test_restore_rolls_back_loads_and_rewrites(spark, dock):
    dock.store("a", "a")
    maintenance.snapshot_table(spark, dock.table)
    dock.store("bad")
    maintenance.deduplicate_table(spark, dock.table)
    for _ in range(2):
        maintenance.restore_snapshot(spark, dock.table)
        assert dock.titles() == dock.titles(SNAPSHOT_NAME) == ["a", "a"]


def test_restore_without_snapshot_raises_and_preserves_table(spark, dock):
    dock.store("a")
    with pytest.raises(FileNotFoundError):
        maintenance.restore_snapshot(spark, dock.table)
    assert dock.titles() == ["a"]


def test_row_recovery_is_idempotent_and_preserves_later_loads(spark, dock):
    dock.store("a", "a", "b")
    maintenance.snapshot_table(spark, dock.table)
    incomplete_rows = [("a", 1, "pop", day(1)), ("b", 1, "pop", day(2))]
    overwrite_table(create_df(spark, incomplete_rows, SONG_TABLE_SCHEMA), dock.table)
    assert [
        maintenance.recover_lost_rows(spark, dock.table).rows_added for _ in range(2)
    ] == [2, 0]
    assert dock.titles() == ["a", "a", "b", "b"]


def test_recovers_lost_file_when_shared_files_contain_identical_rows(spark, dock):
    dock.store("a")
    lost_files = dock.files()
    dock.store("a", "b")
    maintenance.snapshot_table(spark, dock.table)
    assert maintenance.recover_lost_rows(spark, dock.table).rows_added == 0

    rewrite_table(spark, dock.table, lambda df: df.limit(0), list(lost_files))
    assert (
        len(
            read_unshared_files(
                spark, dock.path(SNAPSHOT_NAME), dock.table
            ).inputFiles()
        )
        == 1
    )
    maintenance.recover_lost_rows(spark, dock.table)
    assert dock.titles() == ["a", "a", "b"]


def test_deduplication_keeps_earliest_ingest_time(spark, dock):
    dock.store("a", None, None, at=day(2))
    dock.store("a", at=day(1))
    maintenance.deduplicate_table(spark, dock.table)
    assert collect_multiset(dock.read(), "title", "ingest_datetime") == {
        ("a", day(1)): 1,
        (None, day(2)): 1,
    }


def test_removes_only_exact_duplicate_loads(spark, dock):
    dock.store("a", "a", "b", at=day(1))
    dock.store("a", "b", "b", at=day(2))
    retained_files = dock.files()
    dock.store("b", "a", "a", at=day(3))
    assert maintenance.remove_repeated_loads(spark, dock.table).files_replaced == 1
    assert collect_multiset(dock.read(), "ingest_datetime") == {
        (day(1),): 3,
        (day(2),): 3,
    }
    assert retained_files <= dock.files()


def test_compaction_merges_only_small_files(spark, dock):
    dock.store(*(f"{i**5}" for i in range(3000)))
    large_files = dock.files()
    for category in ("01", "", "pop"):
        dock.store("a", "a", category=category)
    original_rows = collect_multiset(dock.read())

    assert maintenance.compact_table(
        spark, dock.table, 20_000
    ) == maintenance.CompactionResult(4, 2)
    assert maintenance.compact_table(
        spark, dock.table, 20_000
    ) == maintenance.CompactionResult(2, 2)
    assert large_files < dock.files()
    assert collect_multiset(dock.read()) == original_rows


def test_verify_table_copy_requires_new_destination(spark, dock):
    dock.store("a", "a", None)
    counts_df = maintenance.verify_table_copy(spark, dock.table, dock.path("copy"))
    assert collect_rows(counts_df) == [(3, 3, 2, 0, 0)]
    with pytest.raises(FileExistsError):
        maintenance.verify_table_copy(spark, dock.table, dock.path("copy"))


def test_replaced_files_expire_based_on_replacement_time(spark, dock):
    dock.store("a", "a")
    [replaced_file] = dock.files()
    assert maintenance.list_replaced_files(spark, dock.table).isEmpty()
    maintenance.deduplicate_table(spark, dock.table)
    for days, expired in [(6, False), (8, True)]:
        as_of = datetime.now(UTC) + timedelta(days)
        replaced_files_df = maintenance.list_replaced_files(spark, dock.table, 7, as_of)
        assert collect_rows(
            replaced_files_df.selectExpr("split_part(path, '/', -1)", "expired")
        ) == [(replaced_file, expired)]


@pytest.mark.parametrize("window_rows", [0, 100])
def test_change_history_starts_new_version_when_value_reverts(
    spark, dock, monkeypatch, window_rows
):
    monkeypatch.setattr(ordering, "_WINDOW_ROWS", window_rows)
    observations = [(None, 1), (None, 2), (5, 3), (4, 3), (None, 6), (None, 6)]
    rows = [
        ("a", plays, "pop", day(day_of_month)) for plays, day_of_month in observations
    ] + [(None, 1, "pop", day(4))]
    overwrite_table(create_df(spark, rows, SONG_TABLE_SCHEMA), dock.table)
    maintenance.write_change_history(
        spark, dock.table, dock.path("history"), artist="title"
    )
    assert collect_multiset(
        dock.read("history"), "plays", "valid_from", "valid_to", "n_loads"
    ) == {
        (None, day(1), day(3), 2): 1,
        (5, day(3), day(6), 1): 1,
        (None, day(6), None, 1): 1,
    }
