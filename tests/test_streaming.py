"""Test streaming jobs with crashes, restarts, and late or duplicate input."""

import shutil

import pytest
from pyspark.errors import PythonException

from quayside.operators import skew
from quayside.plans.loads import ingest_pending
from quayside.plans.maintenance import compact_table
from quayside.sources.notifications import stream_notifications
from quayside.sources.table import append_or_create
from quayside.streaming import loads, state
from quayside.streaming.batches import load_micro_batches
from tests.support import (
    SONG_CSV_SCHEMA,
    collect_multiset,
    make_notification_body,
    day,
    make_event_record,
    collect_rows,
    make_songs_csv,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def deliver_notification(dock, file_name, *records):
    """Write a notification as a file and return the stream of notification files."""
    dock.put({file_name: make_notification_body(*records, indent=2)}, bucket="messages")
    return stream_notifications(dock.spark, dock.path("store/messages"))


def test_restart_loads_only_new_files_into_externally_modified_table(spark, dock):
    def run_ingest(files):
        bucket = dock.put(files)
        checkpoint_dir = dock.path("saved")
        return loads.ingest_stream(
            bucket, dock.table, checkpoint_dir, layout=SONG_CSV_SCHEMA, max_files=1
        )

    dock.store("before")
    assert (
        run_ingest(
            {"pop_a.csv": make_songs_csv("a"), "2024/pop_b é.csv": make_songs_csv("b")}
        )
        == 2
    )
    compact_table(spark, dock.table)
    assert run_ingest({}) == 0
    assert run_ingest({"pop_c.csv": make_songs_csv("c", "c")}) == 2
    assert dock.titles() == ["a", "b", "before", "c", "c"]


@pytest.mark.parametrize("job", [loads.ingest_stream, loads.ingest_new_rows_stream])
def test_bucket_stream_ingests_each_upload_once_and_reads_only_pending_files(dock, job):
    def run_ingest(files, landed_at):
        return job(
            dock.put(files, landed_at),
            dock.table,
            dock.path("saved"),
            layout=SONG_CSV_SCHEMA,
        )

    assert (
        run_ingest(
            {
                "pop_a.csv": make_songs_csv("a"),
                "_x.csv": make_songs_csv("x"),
                "empty": "",
            },
            day(1),
        )
        == 2
    )
    assert run_ingest({"pop_a.csv": make_songs_csv("b")}, day(2)) == 1
    assert dock.titles() == ["a", "b", "x"]
    assert not list(dock.root.glob("saved/journal/micro_batch=*"))
    assert ingest_pending(dock.put({}), dock.table, layout=SONG_CSV_SCHEMA) == []


@pytest.mark.parametrize("stored_before_the_stop", [False, True])
def test_micro_batch_loads_exactly_once_despite_crash(dock, stored_before_the_stop):
    dock.land({"pop_a": make_songs_csv("a"), "pop_b": make_songs_csv("b")})

    def write_batch(uploads_df, load_id):
        return append_or_create(uploads_df.select("object_key"), dock.table, load_id)

    def simulate_crash(uploads_df, load_id):
        if stored_before_the_stop:
            write_batch(uploads_df, load_id)
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        load_micro_batches(dock.landing.arrivals(), dock.path("saved"), simulate_crash)
    for committed_file in list(dock.root.glob("saved/journal/*/*.parquet")):
        shutil.copy(
            committed_file, committed_file.with_name(f"lost-task-{committed_file.name}")
        )
    load_micro_batches(dock.landing.arrivals(), dock.path("saved"), write_batch)
    assert collect_multiset(dock.read()) == {("pop_a",): 1, ("pop_b",): 1}


def test_partially_loaded_backlog_resumes_with_different_max_files(dock, monkeypatch):
    titles = list("abcdefgh")
    bucket = dock.put({title: make_songs_csv(title) for title in titles})
    checkpoint_dir = dock.path("saved")

    def append_then_crash(*args):
        append_or_create(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loads, "append_or_create", append_then_crash)
        loads.ingest_stream(
            bucket, dock.table, checkpoint_dir, layout=SONG_CSV_SCHEMA, max_files=4
        )
    loads.ingest_stream(bucket, dock.table, checkpoint_dir, layout=SONG_CSV_SCHEMA)
    assert dock.titles() == titles


def test_running_stream_picks_up_new_files(spark, dock):
    dock.land({"pop_a": make_songs_csv("a")})

    def write_batch(uploads_df, load_id):
        result = append_or_create(uploads_df.select("object_key"), dock.table, load_id)
        if result.first_load:
            dock.land({"pop_b": make_songs_csv("b")})
        else:
            spark.streams.active[0].stop()
        return result

    upload_stream = dock.landing.arrivals()
    assert (
        load_micro_batches(upload_stream, dock.path("saved"), write_batch, every=0.2)
        == 2
    )


def test_deleted_file_fails_stream_unless_missing_files_are_ignored(dock, settings):
    bucket = dock.put(
        {"pop_a": make_songs_csv("a"), "pop_gone": make_songs_csv("gone")}
    )
    checkpoint_dir = dock.path("saved")

    def delete_file_then_crash(uploads_df, load_id):
        (dock.root / "store/in/pop_gone").unlink()
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        load_micro_batches(bucket.arrivals(), checkpoint_dir, delete_file_then_crash)
    with pytest.raises(PythonException, match="pop_gone"):
        loads.ingest_stream(bucket, dock.table, checkpoint_dir, layout=SONG_CSV_SCHEMA)
    settings({"spark.sql.files.ignoreMissingFiles": "true"})
    loads.ingest_stream(bucket, dock.table, checkpoint_dir, layout=SONG_CSV_SCHEMA)
    assert dock.titles() == ["a"]


def test_each_incoming_file_appends_only_its_new_rows(dock):
    def run_ingest(files):
        dock.land(files)
        checkpoint_dir = dock.path("saved")
        return loads.ingest_new_rows_stream(
            dock.landing, dock.table, checkpoint_dir, layout=SONG_CSV_SCHEMA
        )

    dock.store("a", at=day(1))
    assert (
        run_ingest(
            {
                "pop_1": make_songs_csv("a", "a", "b"),
                "pop_2": make_songs_csv("a", "a", "a", "b"),
            }
        )
        == 3
    )
    assert run_ingest({"pop_1": make_songs_csv("a", "a", "b")}) == 0
    assert dock.titles() == ["a", "a", "a", "b"]
    assert collect_multiset(dock.read(), "ingest_datetime")[(day(1),)] == 1


def test_null_and_heavily_duplicated_rows_load_up_to_max_count_per_file(
    dock, monkeypatch
):
    monkeypatch.setattr(skew, "PIECE_ROWS", 3)
    dock.store(None, "even", "fewer", "fewer", "seven")
    # The lines with missing, unparsable and extra fields are synthetic test data.
    malformed_csv = make_songs_csv("", "", "") + "3\n\n4,,many\n5,six,1,surplus\n"
    duplicates_csv = make_songs_csv("", "even", "fewer", *["six"] * 6, *["seven"] * 8)
    dock.land(
        {
            "pop_odd": malformed_csv,
            "pop_1": duplicates_csv,
            "pop_2": duplicates_csv,
            "pop_none": make_songs_csv(),
            "pop_": "",
        }
    )
    loads.ingest_new_rows_stream(
        dock.landing, dock.table, dock.path("saved"), layout=SONG_CSV_SCHEMA
    )
    assert collect_multiset(dock.read(), "title", "plays") == {
        (None, 1): 3,
        (None, None): 2,
        ("even", 1): 1,
        ("fewer", 1): 2,
        ("six", 1): 6,
        ("seven", 1): 8,
    }


def test_event_loads_upload_as_of_event_time_once_despite_late_duplicates(dock):
    dock.land({"pop_a": make_songs_csv("old")}, at=day(1))
    dock.land({"pop_a": make_songs_csv("new")}, at=day(5))
    old_event = make_event_record("pop_a", time=day(2))
    new_event = make_event_record("pop_a", time=day(28))

    def run_ingest(file_name, *records):
        paths = dock.table, dock.path("failures"), dock.path("saved")
        messages = deliver_notification(dock, file_name, *records)
        return loads.ingest_notified_stream(
            messages, dock.landing, *paths, layout=SONG_CSV_SCHEMA
        )

    assert (
        run_ingest("1.json", new_event, new_event, make_event_record("pop_missing"))
        == 1
    )
    assert run_ingest("2.json", old_event, new_event) == 1
    assert collect_multiset(dock.read(), "title", "ingest_datetime") == {
        ("old", day(2)): 1,
        ("new", day(28)): 1,
    }
    assert collect_rows(dock.read("failures"), "object_key") == [("pop_missing",)]


def test_late_create_event_does_not_restore_deleted_object(spark, dock, tmp_path):
    checkpoint_dir = str(tmp_path / "saved")

    def update_and_read_state(file_name, *records):
        messages = deliver_notification(dock, file_name, *records)
        state.track_object_state(messages, checkpoint_dir).awaitTermination()
        state_df = state.read_object_state(spark, checkpoint_dir)
        return dict(collect_rows(state_df, "object_key", "is_present"))

    delete_event = make_event_record("a", "ObjectRemoved:Delete", sequencer="10")
    assert update_and_read_state("1.json", delete_event) == {"a": False}
    late_events = make_event_record("a", sequencer="000f"), make_event_record(
        "b", sequencer="0"
    )
    assert update_and_read_state("2.json", *late_events) == {"a": False, "b": True}


def test_category_totals_accumulate_as_files_arrive(spark, dock, tmp_path):
    checkpoint_dir = str(tmp_path / "saved")

    def update_and_read_totals(files, landed_at):
        state.track_category_totals(
            dock.put(files, landed_at).arrivals(), checkpoint_dir
        ).awaitTermination()
        return set(collect_multiset(state.read_category_totals(spark, checkpoint_dir)))

    assert update_and_read_totals({"pop_a": make_songs_csv("a", "b")}, day(2)) == {
        ("pop", 1, 2, day(2))
    }
    assert update_and_read_totals(
        {"pop_a": make_songs_csv("c"), "_b": make_songs_csv(), "_c": ""}, day(1)
    ) == {
        ("pop", 2, 3, day(2)),
        ("", 2, 0, day(1)),
    }
