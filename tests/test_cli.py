"""End-to-end tests for the CLI."""

import pytest

from quayside import cli
from tests.support import (
    collect_multiset,
    make_notification_body,
    day,
    make_event_record,
    collect_rows,
    make_songs_csv,
)

CSV_SCHEMA = "_c0 int, title string, plays int"


def run_cli(job, *flags, **options):
    cli.main([job, *flags, *(f"--{name}={value}" for name, value in options.items())])


def test_every_job_prints_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            run_cli(job.__name__, "--help")
        assert job.__name__ in capsys.readouterr().out


def test_run_job_loads_from_descriptors_and_can_be_rolled_back(dock, capsys):
    dock.store("old")
    dock.put({"pop_a.csv": make_songs_csv("a")})
    run_cli(
        "run_job",
        "--take_snapshot",
        buckets=dock.path("store/in"),
        table=dock.table,
        new_bucket_name='{"name": "in"}',
        new_object_key='{"key": "pop_a.csv"}',
        layout=CSV_SCHEMA,
        at="2024-06-02T02:00+02:00",
    )
    assert "table_rows=2" in capsys.readouterr().out
    assert ("a", 1, "pop", day(2)) in collect_multiset(dock.read())

    run_cli("snapshot_diff", table=dock.table, snapshot=dock.path("ReadOnly__songs"))
    assert "snapshot_copies" in capsys.readouterr().out
    run_cli("sql", query="SELECT upper(title) FROM songs", views=f"songs={dock.table}")
    assert "OLD" in capsys.readouterr().out
    run_cli("restore_snapshot", table=dock.table)
    assert dock.titles() == ["old"]


def test_upload_event_loads_referenced_object(dock, capsys):
    dock.put(
        {
            "pop_a.csv": make_songs_csv("a"),
            "event.json": make_notification_body(
                make_event_record("pop_a.csv"), indent=2
            ),
        }
    )
    path_options = {"buckets": dock.path("store/in"), "table": dock.table}
    run_cli(
        "handle_upload_event",
        document=dock.path("store/in/event.json"),
        layout=CSV_SCHEMA,
        **path_options,
    )
    assert "status='loaded'" in capsys.readouterr().out
    assert dock.titles() == ["a"]


def test_schema_mismatch_exits_with_error_message(dock):
    dock.store("old")
    dock.put({"pop_a.csv": make_songs_csv("a")})
    with pytest.raises(SystemExit, match="ingest_files: missing columns"):
        run_cli("ingest_files", buckets=dock.path("store/in"), table=dock.table)


def test_summarize_deliveries_reads_directory_and_writes_table(dock):
    message = make_notification_body(make_event_record("pop_a.csv"), indent=2)
    # The second message is intentionally truncated.
    dock.put({"1.json": message, "2024/2.json": message[:-3]})
    run_cli(
        "summarize_deliveries",
        deliveries=dock.path("store/in"),
        output=dock.path("report"),
    )
    summary = collect_rows(dock.read("report"), "status", "n_created")
    assert sorted(summary) == [("ok", 1), ("unreadable", 0)]
