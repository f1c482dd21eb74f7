"""Command-line interface: ``python -m quayside <job> --<parameter> <value> ...``.

Subcommands and options are generated from each job function's name and signature, which keeps the
CLI in sync with the Python API.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.functions.csv_text import Quoting
from quayside.operators import counting, history, notifications, setops
from quayside.operators.sql import sql_over_views
from quayside.plans import (
    audits,
    checked,
    loads,
    maintenance,
    merges,
    previews,
    sheets,
    triggered,
)
from quayside.scratch import scratch_scope
from quayside.session import build_session
from quayside.sources.landing import Buckets, Landing, VersionedFolder
from quayside.sources.notifications import read_notifications, stream_notifications
from quayside.sources.table import overwrite_table, read_table
from quayside.streaming import loads as stream_loads
from quayside.streaming import state


def sql(spark: SparkSession, query: str, views: Sequence[str]) -> DataFrame:
    """Run a SQL query over tables."""
    paths = dict(view.split("=", 1) for view in views)
    return sql_over_views(
        spark, query, **{name: read_table(spark, paths[name]) for name in paths}
    )


JOBS: list[Callable[..., Any]] = [
    loads.ingest_files,
    loads.ingest_new_rows,
    loads.ingest_pending,
    checked.ingest_header_checked,
    checked.ingest_by_header_name,
    checked.ingest_with_quarantine,
    triggered.handle_upload_event,
    triggered.handle_upload_events,
    triggered.run_job,
    triggered.run_jobs,
    triggered.ingest_job_runs,
    triggered.ingest_on_notification,
    triggered.ingest_notified,
    triggered.ingest_missed_files,
    merges.reload_category,
    merges.ingest_replace_reuploads,
    merges.apply_removals,
    merges.upsert_files,
    sheets.convert_untidy_csv,
    sheets.convert_unknown_csv,
    sheets.convert_inferred_csv,
    stream_loads.ingest_stream,
    stream_loads.ingest_new_rows_stream,
    stream_loads.ingest_notified_stream,
    state.track_category_totals,
    state.read_category_totals,
    state.track_object_state,
    state.read_object_state,
    maintenance.snapshot_table,
    maintenance.restore_snapshot,
    maintenance.recover_lost_rows,
    maintenance.deduplicate_table,
    maintenance.remove_repeated_loads,
    maintenance.compact_table,
    maintenance.list_replaced_files,
    maintenance.write_change_history,
    maintenance.verify_table_copy,
    previews.find_new_rows,
    previews.find_dropped_rows,
    previews.merge_distinct_rows,
    previews.file_load_status,
    previews.classify_new_rows,
    audits.list_landed_files,
    audits.header_drift_report,
    audits.cell_error_profile,
    audits.duplicate_uploads,
    audits.damaged_uploads,
    audits.reconcile_landing,
    notifications.summarize_deliveries,
    notifications.dispatch_notifications,
    notifications.load_manifest,
    notifications.notification_delay_report,
    history.ingest_report,
    history.load_novelty_report,
    history.repeated_loads,
    counting.approx_distinct_rows,
    setops.snapshot_diff,
    sql,
]

# argparse settings for each job parameter, keyed by parameter name.
_OPTIONS: dict[str, dict[str, Any]] = {
    "table": {"help": "the table's folder"},
    "snapshot": {"help": "the folder of the table's snapshot"},
    "tables": {"help": "a folder for one table per layout"},
    "history": {"help": "a table for the artists' versions"},
    "document": {"help": "a file that holds one notification, or - for standard input"},
    "copy": {"help": "a new folder for the copy"},
    "report": {"help": "a table for the report on the uploads"},
    "refused": {"help": "a table for the refused uploads"},
    "quarantine": {"help": "a table for the malformed lines"},
    "failures": {"help": "a table for the requests that found no file"},
    "profile": {"help": "a table for the columns and their types"},
    "checkpoint": {"help": "a shared folder for the stream's progress"},
    "runs": {"help": "a table of runs with their start times and two arguments"},
    "deliveries": {"help": "a folder of notifications, one JSON file each"},
    "delivery_stream": {
        "help": "a folder to watch for notifications, one JSON file each"
    },
    "new_bucket_name": {"help": 'a bucket descriptor, like {"name": "uploads"}'},
    "new_object_key": {"help": 'an object descriptor, like {"key": "folk_top.csv"}'},
    "category": {"help": "the category, exactly as it is stored"},
    "layout": {
        "help": "the files' fields, like '_c0 int, title string'; by default an artist's"
    },
    "quoting": {
        "choices": ["backslash", "doubled"],
        "help": "how the files escape a quote",
    },
    "columns": {"nargs": "+", "help": "the cleaned names that a file must have"},
    "index_name": {"help": "the name for an unnamed first column"},
    "key": {"nargs": "+", "help": "the columns that identify a row"},
    "artist": {"help": "the column that identifies an artist"},
    "query": {"help": "the query's text"},
    "views": {
        "nargs": "+",
        "metavar": "NAME=TABLE",
        "help": "the tables that it may use",
    },
    "store": {"help": "what stands before the bucket in a path"},
    "at": {
        "type": datetime.fromisoformat,
        "help": "the load time, UTC unless stated; or now",
    },
    "load_id": {"help": "a name for the load, under which a retry adds nothing"},
    "take_snapshot": {
        "action": "store_true",
        "help": "snapshot the table before the load",
    },
    "decode_keys": {
        "action": "store_true",
        "help": "undo the URL encoding of announced keys",
    },
    "steps": {"type": int, "help": "the number of steps to save progress after"},
    "stop_after": {
        "type": int,
        "help": "leave the steps beyond this number to a later run",
    },
    "every": {
        "type": float,
        "help": "keep running and look for input every so many seconds",
    },
    "max_files": {"type": int, "help": "about the most files to store in one step"},
    "target_bytes": {"type": int, "help": "the size of the merged files"},
    "retention_days": {
        "type": float,
        "help": "the age from which a replaced file is expired",
    },
    "late_seconds": {
        "type": int,
        "help": "the delay from which a delivery counts as late",
    },
}

# Readers that convert an option's string value to a job argument once Spark is available.
_OPTION_READERS: dict[str, Callable[[SparkSession, str], Any]] = {
    "deliveries": read_notifications,
    "delivery_stream": stream_notifications,
    "document": lambda _, path: (
        sys.stdin.read() if path == "-" else Path(path).read_text("utf-8")
    ),
    "layout": lambda _, text: StructType.fromDDL(text),
    "quoting": lambda _, text: Quoting[text.upper()],
}

# Job arguments derived from the landing area.
_LANDING_ACCESSORS: dict[str, Callable[[Landing], Any]] = {
    "landing": lambda landing: landing,
    "files": lambda landing: landing.files(),
    "upload_stream": lambda landing: landing.arrivals(),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    job = options["job"]
    try:
        with scratch_scope():
            _handle_result(
                job(**_build_job_arguments(build_session(), job, options)),
                options.get("output"),
            )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quayside", description="Load CSV files into Parquet tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, inspect.signature(job))
    return parser


def _add_options(parser: argparse.ArgumentParser, signature: inspect.Signature) -> None:
    for name, parameter in signature.parameters.items():
        if name in _LANDING_ACCESSORS:
            group = parser.add_mutually_exclusive_group(required=True)
            group.add_argument(
                "--buckets", nargs="+", help="like s3a://uploads or /data/uploads"
            )
            group.add_argument(
                "--versioned", help="a landing folder that keeps every upload"
            )
        elif name != "spark":
            required = parameter.default is parameter.empty
            parser.add_argument(f"--{name}", required=required, **_OPTIONS[name])
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a table for all rows, instead of showing the first"
        )


def _build_job_arguments(
    spark: SparkSession, job: Callable[..., Any], options: dict[str, Any]
) -> dict[str, Any]:
    arguments = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "spark":
            arguments[name] = spark
        elif name in _LANDING_ACCESSORS:
            arguments[name] = _LANDING_ACCESSORS[name](_build_landing(spark, options))
        elif name in options:
            reader = _OPTION_READERS.get(
                name, read_table if parameter.annotation is DataFrame else None
            )
            arguments[name] = reader(spark, options[name]) if reader else options[name]
    return arguments


def _handle_result(result: Any, output: str | None) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if output:
            print(overwrite_table(result, output))
        case DataFrame():
            result.show(truncate=60)
        case int():
            print(f"{result} rows added")
        case _:
            print(result or "nothing to report")


def _build_landing(spark: SparkSession, options: dict[str, Any]) -> Landing:
    if "versioned" in options:
        return VersionedFolder(spark, options["versioned"])
    return Buckets.at(spark, *options["buckets"])
