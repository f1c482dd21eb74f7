"""Load the files referenced by notifications or job arguments.

All requests are resolved in a single join and loaded in a single write, and only the referenced
files are opened. A request with no matching file does not block the others: it is recorded once in
the ``failures`` table, with the reason in ``status``. The next call retries it, unless it did not
specify an object at all.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.columns import LoadTime, align_columns
from quayside.operators.notifications import (
    get_create_events,
    decode_descriptors,
    flatten_notifications,
    decode_object_keys,
)
from quayside.operators.ordering import running_sum
from quayside.operators.uploads import resolve_latest, resolve_uploads, get_run_requests
from quayside.plans.batch import (
    UPLOAD_LEDGER,
    parse_with_load_time,
    build_upload_ledger_entries,
)
from quayside.plans.loads import load_batch
from quayside.schemas import ARTIST_CSV_SCHEMA, OBJECT_ID_COLUMNS, UPLOAD_ID_COLUMNS
from quayside.scratch import materialize, scratch_scope
from quayside.sources.csv_files import CsvFiles
from quayside.sources.landing import Landing
from quayside.sources.store import create_string_df
from quayside.sources.table import (
    Ledgers,
    LoadResult,
    append_or_create,
    count_rows,
    filter_not_in_ledger,
    read_table,
    table_exists,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventOutcome:
    """Result of processing one notification. ``status`` is 'loaded', 'not_found' or 'bad_event'."""

    status: str
    bucket_name: str | None
    object_key: str | None
    rows_added: int
    table_rows: int


@scratch_scope()
def handle_upload_event(
    landing: Landing,
    table: str,
    document: str | Mapping | None,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: datetime | None = None,
    load_id: str | None = None,
    take_snapshot: bool = False,
    decode_keys: bool = False,
) -> EventOutcome:
    """Load the object referenced by a notification's first record and return the outcome.

    ``document`` is a JSON string or the result of ``json.loads``. Nothing is changed if it is
    malformed or references a missing object.
    """
    spark = landing.spark
    body = json.dumps(document) if isinstance(document, Mapping) else document
    record_df = flatten_notifications(
        create_string_df(spark, body=[body]), first_only=True, keep_empty=True
    )
    bucket, key = (
        decode_object_keys(record_df, decode_keys).select(*OBJECT_ID_COLUMNS).first()
    )
    if bucket is None or key is None:
        return EventOutcome(
            "bad_event", bucket, key, 0, _count_table_rows(spark, table)
        )
    upload_df = landing.latest(bucket, key)
    if upload_df is None:
        return EventOutcome(
            "not_found", bucket, key, 0, _count_table_rows(spark, table)
        )
    batch_df = parse_with_load_time(CsvFiles.fetch(upload_df), at, layout)
    result = load_batch(
        batch_df,
        table,
        build_upload_ledger_entries(upload_df),
        load_id=load_id,
        take_snapshot=take_snapshot,
    )
    return EventOutcome("loaded", bucket, key, result.rows_added, result.table_rows)


def handle_upload_events(
    deliveries: DataFrame,
    landing: Landing,
    table: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    decode_keys: bool = False,
) -> DataFrame:
    """Load all deliveries in one write, as if calling ``handle_upload_event`` in arrival order.

    Returns one row per delivery, with its ``delivery_id`` and the ``EventOutcome`` fields.
    """
    requests_df = _get_first_records(deliveries, decode_keys)
    uploads_df = landing.uploads(requests_df)
    file_stats_df = CsvFiles.fetch(uploads_df).with_line_count().describe()
    resolved_df = running_sum(
        resolve_latest(requests_df, file_stats_df).withColumn(
            "rows_added", F.zeroifnull("data_lines")
        ),
        {"added_so_far": F.col("rows_added")},
        ["received_at", "delivery_id"],
    )
    rows_before = _count_table_rows(landing.spark, table)
    batch_df, ledger_entries = _build_batch_and_ledgers(
        resolved_df, F.col("received_at"), layout
    )
    append_or_create(batch_df, table, ledgers=ledger_entries)
    return resolved_df.replace("bad_arguments", "bad_event", "status").selectExpr(
        "delivery_id",
        "status",
        *OBJECT_ID_COLUMNS,
        "rows_added",
        f"{rows_before} + added_so_far table_rows",
    )


@scratch_scope()
def run_job(
    landing: Landing,
    table: str,
    new_bucket_name: str,
    new_object_key: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: datetime | None = None,
    load_id: str | None = None,
    take_snapshot: bool = False,
    decode_keys: bool = False,
) -> LoadResult:
    """Load the object identified by the JSON bucket and object descriptors.

    Raises ``ValueError`` for an invalid descriptor and ``FileNotFoundError`` for a missing object.
    """
    arguments_df = create_string_df(
        landing.spark,
        new_bucket_name=[new_bucket_name],
        new_object_key=[new_object_key],
    )
    request_df = decode_object_keys(decode_descriptors(arguments_df), decode_keys)
    bucket, key = request_df.select(*OBJECT_ID_COLUMNS).first()
    if bucket is None or key is None:
        raise ValueError(
            "expected a JSON object with a name, and a JSON object with a key"
        )
    upload_df = landing.latest(bucket, key)
    if upload_df is None:
        raise FileNotFoundError(f"{bucket} holds no object {key}")
    batch_df = parse_with_load_time(CsvFiles.fetch(upload_df), at, layout)
    return load_batch(
        batch_df,
        table,
        build_upload_ledger_entries(upload_df),
        load_id=load_id,
        take_snapshot=take_snapshot,
    )


@scratch_scope()
def run_jobs(
    runs: DataFrame,
    landing: Landing,
    table: str,
    failures: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
) -> LoadResult:
    """Load all runs, as if calling ``run_job`` with a snapshot for each in start time order.

    Each run loads the current version of its object, using its start time as the ingest timestamp.
    Only the last snapshot would be retained, so all earlier runs are batched into one write. Each
    ``run_id`` is loaded at most once, even across calls.
    """
    requests_df = materialize(
        filter_not_in_ledger(get_run_requests(runs), table, "runs"), "requests"
    )
    resolved_df = materialize(
        resolve_latest(requests_df, landing.uploads(requests_df)), "resolved"
    )
    _record_failures(resolved_df, failures)
    sorted_runs_df = resolved_df.filter("status = 'loaded'").sort(
        F.desc("started_at"), F.desc("run_id")
    )
    latest_runs = sorted_runs_df.select("run_id").take(2)
    if not latest_runs:
        return LoadResult(False, 0, _count_table_rows(landing.spark, table))

    def build_batch(runs_df: DataFrame) -> tuple[DataFrame, Ledgers]:
        return _build_batch_and_ledgers(
            runs_df, F.col("started_at"), layout, {"runs": ["run_id"]}
        )

    is_last_run = F.col("run_id") == latest_runs[0].run_id
    earlier_result = LoadResult(False, 0)
    if len(latest_runs) > 1:
        batch_df, ledger_entries = build_batch(resolved_df.filter(~is_last_run))
        earlier_result = append_or_create(batch_df, table, ledgers=ledger_entries)
    batch_df, ledger_entries = build_batch(resolved_df.filter(is_last_run))
    final_result = load_batch(batch_df, table, ledger_entries, take_snapshot=True)
    rows_added = earlier_result.rows_added + final_result.rows_added
    return LoadResult(
        earlier_result.first_load or final_result.first_load,
        rows_added,
        final_result.table_rows,
    )


@scratch_scope()
def ingest_job_runs(
    runs: DataFrame,
    landing: Landing,
    table: str,
    failures: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
) -> LoadResult:
    """Load the upload referenced by each run's arguments, as of the run's start time.

    Each ``run_id`` is loaded at most once, even across calls.
    """
    requests_df = filter_not_in_ledger(get_run_requests(runs), table, "runs")
    resolved_df = resolve_uploads(
        requests_df, landing.uploads(requests_df), "started_at"
    )
    load_time = F.col("started_at")
    return load_resolved(
        resolved_df, table, failures, load_time, layout, ledgers={"runs": ["run_id"]}
    )


@scratch_scope()
def ingest_on_notification(
    deliveries: DataFrame,
    landing: Landing,
    table: str,
    failures: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    decode_keys: bool = False,
) -> LoadResult:
    """Load the upload referenced by each delivery's first record, as of its arrival time.

    The event type is not checked, and a message delivered twice is loaded twice. Each
    ``delivery_id`` is loaded at most once, even across calls.
    """
    requests_df = _get_first_records(
        filter_not_in_ledger(deliveries, table, "deliveries"), decode_keys
    )
    resolved_df = resolve_uploads(
        requests_df, landing.uploads(requests_df), "received_at"
    )
    load_time = F.col("received_at")
    ledgers = {"deliveries": ["delivery_id"]}
    return load_resolved(
        resolved_df, table, failures, load_time, layout, ledgers=ledgers
    )


@scratch_scope()
def ingest_notified(
    deliveries: DataFrame,
    landing: Landing,
    table: str,
    failures: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: LoadTime = None,
    decode_keys: bool = False,
) -> LoadResult:
    """Load the latest upload of every object that has an ObjectCreated event.

    Each upload is loaded at most once, even with duplicate events or across calls.
    """
    requests_df = (
        decode_object_keys(get_create_events(deliveries), decode_keys)
        .select(*OBJECT_ID_COLUMNS)
        .distinct()
    )
    resolved_df = resolve_latest(requests_df, landing.uploads(requests_df))
    unprocessed_df = materialize(
        filter_not_in_ledger(resolved_df, table, UPLOAD_LEDGER), "requests"
    )
    return load_resolved(unprocessed_df, table, failures, at, layout)


@scratch_scope()
def ingest_missed_files(
    deliveries: DataFrame,
    landing: Landing,
    table: str,
    report: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: LoadTime = None,
    load_id: str | None = None,
    decode_keys: bool = False,
) -> LoadResult:
    """Backfill the uploads that ``ingest_on_notification`` misses and record them in ``report``.

    An upload is missed if its notification was lost, referenced it only after the first record, or
    URL-encoded its key. Each upload is backfilled at most once, even across calls.
    """
    uploads_df = landing.uploads()
    requests_df = _get_first_records(deliveries, decode_keys)
    triggered_df = resolve_uploads(
        requests_df, uploads_df.select(*UPLOAD_ID_COLUMNS), "received_at"
    )
    unmatched_df = uploads_df.join(
        triggered_df.select(*UPLOAD_ID_COLUMNS).distinct(),
        list(UPLOAD_ID_COLUMNS),
        "left_anti",
    )
    missed_df = materialize(
        filter_not_in_ledger(unmatched_df, table, UPLOAD_LEDGER), "missed"
    )

    report_result = append_or_create(
        missed_df.select(*UPLOAD_ID_COLUMNS), report, load_id
    )
    log.info("%d uploads were missed; see %s", report_result.rows_added, report)
    batch_df = parse_with_load_time(CsvFiles.fetch(missed_df), at, layout)
    return append_or_create(
        batch_df, table, load_id, build_upload_ledger_entries(missed_df)
    )


def load_resolved(
    resolved_df: DataFrame,
    table: str,
    failures: str,
    at: LoadTime,
    layout: StructType,
    *,
    load_id: str | None = None,
    ledgers: Mapping[str, Sequence[str]] | None = None,
) -> LoadResult:
    """Load the upload matched to each request and record unmatched requests in ``failures``.

    ``resolved_df`` must be materialized. ``ledgers`` maps each ledger name to the columns to record
    for requests that need no retry. These entries are written together with the loaded rows.
    """
    _record_failures(resolved_df, failures, load_id)
    batch_df, ledger_entries = _build_batch_and_ledgers(
        resolved_df, at, layout, ledgers
    )
    return append_or_create(batch_df, table, load_id, ledger_entries)


def _build_batch_and_ledgers(
    resolved_df: DataFrame,
    at: LoadTime,
    layout: StructType,
    ledgers: Mapping[str, Sequence[str]] | None = None,
) -> tuple[DataFrame, Ledgers]:
    matched_df = resolved_df.filter("status = 'loaded'")
    processed_df = resolved_df.filter("status != 'not_found'")
    ledger_entries = {
        name: processed_df.select(*columns) for name, columns in (ledgers or {}).items()
    }
    batch_df = parse_with_load_time(CsvFiles.fetch(matched_df), at, layout)
    return batch_df, ledger_entries | build_upload_ledger_entries(
        matched_df.select(*UPLOAD_ID_COLUMNS).distinct()
    )


def _record_failures(
    resolved_df: DataFrame, failures: str, load_id: str | None = None
) -> None:
    """Append failures that are not yet recorded. A ``load_id``, if given, makes that check cheap."""
    spark = resolved_df.sparkSession
    failed_df = resolved_df.filter("status != 'loaded'").drop(
        "landed_at", "file_id", "size_bytes", "path"
    )
    if load_id is None and table_exists(spark, failures):
        failed_df = failed_df.subtract(
            align_columns(read_table(spark, failures), failed_df.schema)
        )
    result = append_or_create(failed_df, failures, load_id)
    log.info("%d more requests found no file; see %s", result.rows_added, failures)


def _count_table_rows(spark: SparkSession, table: str) -> int:
    return count_rows(spark, table) if table_exists(spark, table) else 0


def _get_first_records(deliveries: DataFrame, decode_keys: bool) -> DataFrame:
    """Return the bucket and key from each delivery's first record, or nulls if it has no records."""
    records_df = flatten_notifications(deliveries, first_only=True, keep_empty=True)
    requests_df = decode_object_keys(records_df, decode_keys).select(
        "delivery_id", "received_at", *OBJECT_ID_COLUMNS
    )
    return materialize(requests_df, "requests")
