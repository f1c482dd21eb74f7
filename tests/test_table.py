"""Test table appends, write validation, copies, and crash recovery at every commit step."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside.folder import Folder, escape_glob
from quayside.operators.columns import SchemaMismatch
from quayside.sources import publish
from quayside.sources.table import (
    LoadResult,
    append_or_create,
    copy_table,
    overwrite_table,
    read_ledger,
    read_load,
    rewrite_table,
    table_exists,
)
from tests.support import SONG_TABLE_SCHEMA, collect_multiset, day, create_df


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_rename(monkeypatch, rename_index):
    call_counter = count()
    original_rename = Folder._rename

    def rename_or_crash(*args):
        if next(call_counter) >= rename_index:
            raise SimulatedCrash
        original_rename(*args)

    monkeypatch.setattr(Folder, "_rename", rename_or_crash)


@pytest.fixture
def batch(spark):
    return create_df(
        spark, [("x", 1, "pop", day(2)), ("y", 1, "01", day(2))], SONG_TABLE_SCHEMA
    )


def test_append_writes_snappy_files_and_preserves_existing_files(spark, dock, batch):
    assert dock.store("a") == LoadResult(first_load=True, rows_added=1)
    old_files = dock.files()
    reordered_df = batch.select(batch.columns[::-1])
    assert append_or_create(reordered_df, dock.table) == LoadResult(
        first_load=False, rows_added=2
    )

    assert old_files < dock.files()
    assert spark.read.parquet(escape_glob(dock.table)).count() == 3
    for file_name in dock.files():
        footer = pq.read_metadata(f"{dock.table}/{file_name}")
        assert footer.schema.names == batch.columns
        assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_retried_load_is_idempotent(spark, dock):
    dock.store("a")
    rows_added = [dock.store("b", load_id="../run 1").rows_added for _ in range(2)]
    assert rows_added == [1, 0]
    assert dock.titles() == ["a", "b"]
    assert collect_multiset(read_load(spark, dock.table, "../run 1"), "title") == {
        ("b",): 1
    }


def test_append_skips_duplicate_loads_and_rejects_schema_mismatches(spark, dock):
    first_df, second_df = (
        create_df(spark, [(title, 1, "pop", day(1))], SONG_TABLE_SCHEMA)
        for title in "ab"
    )
    reordered_df = second_df.select(second_df.columns[::-1])
    for load_id, batch_df in [
        ("a", first_df),
        ("b", reordered_df),
        ("b", reordered_df),
    ]:
        append_or_create(batch_df, dock.table, load_id)
    for load_id, column in [("c", "note"), ("d", "plays")]:
        with pytest.raises(SchemaMismatch):
            append_or_create(
                second_df.withColumn(column, F.lit("text")), dock.table, load_id
            )
    assert collect_multiset(dock.read()) == collect_multiset(first_df.union(second_df))


def test_concurrent_appends_succeed(dock):
    dock.store("a")
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(dock.store, "bcdefg"))
    assert dock.titles() == list("abcdefg")


def test_empty_table_rejects_schema_mismatch(dock, batch):
    append_or_create(batch.limit(0), dock.table)
    mismatched_dfs = [
        batch.drop("plays"),
        batch.withColumn("note", F.lit("extra")),
        batch.withColumn("plays", F.col("plays").cast("bigint")),
        batch.withColumnRenamed("title", "Title"),
    ]
    for mismatched_df in mismatched_dfs:
        with pytest.raises(SchemaMismatch):
            append_or_create(mismatched_df, dock.table)
    assert dock.titles() == []


def test_unreadable_table_is_not_treated_as_missing(dock, batch):
    (dock.root / "songs").mkdir(parents=True)
    (dock.root / "songs/part-0.parquet").write_text("made up: not Parquet")
    with pytest.raises(Exception, match="footer"):
        append_or_create(batch, dock.table)
    assert dock.files() == {"part-0.parquet"}


def test_partitioned_table_rejects_appends_but_can_be_copied(spark, dock, batch):
    batch.write.partitionBy("title").parquet(dock.path("foreign"))
    with pytest.raises(ValueError, match="not a flat folder"):
        append_or_create(batch, dock.path("foreign"))
    copy_table(spark, dock.path("foreign"), dock.table)
    assert dock.titles() == ["x", "y"]


def test_table_cannot_be_overwritten_from_its_own_files(spark, dock):
    dock.store("a")
    with pytest.raises(ValueError, match="its own files"):
        overwrite_table(dock.read().distinct(), dock.table)
    for target in (
        f"{dock.table}/",
        f"{dock.table}/../songs",
        f"{dock.table}/in",
        str(dock.root),
    ):
        with pytest.raises(ValueError, match="its own files"):
            copy_table(spark, dock.table, target)
    assert dock.titles() == ["a"]


def test_overwrite_archives_replaced_files(dock, batch):
    dock.store("a")
    (old_file,) = dock.files()
    overwrite_table(batch, dock.table)
    assert dock.titles() == ["x", "y"]
    assert list(dock.root.glob(f"songs/_quayside/replaced/*/{old_file}"))


def test_failed_write_leaves_table_unchanged(spark, dock):
    dock.store("a")
    with pytest.raises(PySparkException):
        rewrite_table(
            spark, dock.table, lambda df: df.filter("raise_error(title) IS NULL")
        )
    assert dock.titles() == ["a"]
    assert not list(dock.root.glob("songs/_quayside/staging/*"))


def test_task_retry_does_not_duplicate_rows(spark, dock):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made up: the executor is gone")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_once, "id bigint")
    assert append_or_create(df, dock.table).rows_added == 100
    assert collect_multiset(dock.read()) == {(i,): 1 for i in range(100)}


@pytest.mark.parametrize("step", range(5))
def test_interrupted_append_commits_rows_and_ledger_atomically(
    spark, dock, batch, monkeypatch, step
):
    def append_batch():
        return append_or_create(
            batch, dock.table, "first", {"seen": batch.select("title")}
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_rename(patch, step)
        append_batch()
    assert table_exists(spark, dock.table) == (step > 0)
    assert append_batch().rows_added == (0 if step else 2)
    assert dock.titles() == ["x", "y"]
    assert read_ledger(spark, dock.table, "seen").count() == 2


@pytest.mark.parametrize("step", range(5))
def test_interrupted_overwrite_is_atomic(dock, batch, monkeypatch, step):
    dock.store("a")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_rename(patch, step)
        overwrite_table(batch, dock.table)
    assert dock.titles() == (["x", "y"] if step else ["a"])


def test_large_interrupted_commit_is_completed_on_executors(dock, batch, monkeypatch):
    dock.store("a")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_rename(patch, 2)
        overwrite_table(batch, dock.table)
    monkeypatch.setattr(publish, "_MAX_DIRECT_RENAMES", 0)
    assert dock.titles() == ["x", "y"]


@pytest.mark.parametrize("limit", [0, 1000])
def test_recovery_preserves_old_files_when_staged_files_are_missing(
    dock, batch, monkeypatch, limit
):
    dock.store("a")
    old_files = dock.files()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_rename(patch, 1)
        overwrite_table(batch, dock.table)
    for staged_file in list(dock.root.glob("songs/_quayside/staging/*/rows/*.parquet")):
        staged_file.unlink()

    monkeypatch.setattr(publish, "_MAX_DIRECT_RENAMES", limit)
    with pytest.raises((OSError, PySparkException), match="staging"):
        dock.read()
    assert dock.files() == old_files
