"""Queries over notifications, job runs and the loads they trigger."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import notifications, uploads
from quayside.plans import maintenance, triggered
from quayside.queries.sql_parts import (
    BUSINESS_COLUMNS,
    EVENT_TIMESTAMP_EXPR,
    KEY_CATEGORY_EXPR,
    LANDED_CTES,
    DECODED_KEY_EXPR,
    RECORDS_CTES,
    RUNS_CTE,
    INGEST_TIME_EXPR,
    STORED_COLUMNS,
    build_resolved_cte,
)
from quayside.queries.workspace import LOADED_AT, Workspace
from quayside.sources.table import read_load, read_table

_URI_EXPR = "'s3a://' || bucket_name || '/' || object_key AS uri"
_FIRST_RECORDS = build_resolved_cte(
    "(SELECT * FROM records WHERE record_index = 0)", "received_at"
)

# Merging into an empty JSON object drops null fields.
_ARGUMENT_EXPRS = """
    if(json_type(record, '$.s3.bucket') = 'OBJECT', CAST(json_merge_patch('{}', json_object(
        'name', bucket_name,
        'ownerIdentity', if(json_type(record, '$.s3.bucket.ownerIdentity') = 'OBJECT',
            json_object('principalId', bucket_owner), NULL),
        'arn', bucket_arn)) AS VARCHAR), NULL) AS new_bucket_name,
    if(json_type(record, '$.s3.object') = 'OBJECT', CAST(json_merge_patch('{}', json_object(
        'key', object_key, 'size', size_bytes, 'eTag', etag, 'sequencer', sequencer
    )) AS VARCHAR), NULL) AS new_object_key"""


def read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's parse status, record count and ObjectCreated event count."""
    return notifications.summarize_deliveries(_read_deliveries(spark, data_dir))


READ_NOTIFICATIONS_SQL = f"""
WITH {RECORDS_CTES}
SELECT delivery_id,
    CASE WHEN document IS NULL THEN 'unreadable' WHEN len(elements) = 0 THEN 'no_records' ELSE 'ok'
    END AS status,
    CAST(len(elements) AS INTEGER) AS n_records,
    CAST(len(list_filter(elements, lambda record: starts_with(
        json_extract_string(record, '$.eventName'), 'ObjectCreated:'))) AS INTEGER) AS n_created
FROM documents"""


def flatten_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the deliveries into one row per notification record."""
    records_df = notifications.flatten_notifications(_read_deliveries(spark, data_dir))
    return records_df.drop("bucket", "object")


FLATTEN_NOTIFICATIONS_SQL = (
    f"WITH {RECORDS_CTES} SELECT * EXCLUDE (received_at, record) FROM records"
)


def encode_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each notification record's bucket and object descriptors as JSON job arguments."""
    records_df = notifications.flatten_notifications(_read_deliveries(spark, data_dir))
    descriptors_df = records_df.select(
        "delivery_id", "record_index", "bucket", "object"
    )
    return notifications.encode_descriptors(descriptors_df)


ENCODE_DESCRIPTORS_SQL = f"""
WITH {RECORDS_CTES} SELECT delivery_id, record_index, {_ARGUMENT_EXPRS} FROM records"""


def dispatch_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the load job's arguments from each delivery's first record."""
    return notifications.dispatch_notifications(_read_deliveries(spark, data_dir))


DISPATCH_NOTIFICATIONS_SQL = f"""
WITH {RECORDS_CTES}
SELECT delivery_id, bucket_name, object_key, {_ARGUMENT_EXPRS} FROM records
WHERE record_index = 0 AND new_bucket_name IS NOT NULL AND new_object_key IS NOT NULL"""


def build_load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects that have an ObjectCreated event, with their URI and category."""
    return notifications.load_manifest(_read_deliveries(spark, data_dir))


LOAD_MANIFEST_SQL = f"""
WITH {RECORDS_CTES}
SELECT bucket_name, object_key, {_URI_EXPR}, {KEY_CATEGORY_EXPR} AS language_category, count(*) AS n_records
FROM announced GROUP BY bucket_name, object_key"""


def notification_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency and redelivery counts for ObjectCreated events, by bucket and day."""
    deliveries_df = Workspace(spark, data_dir).recorded("notifications")
    return notifications.notification_delay_report(deliveries_df)


NOTIFICATION_DELAY_REPORT_SQL = f"""
WITH {RECORDS_CTES},
creations AS (
    SELECT bucket_name, object_key, sequencer, {EVENT_TIMESTAMP_EXPR} AS made_at, count(*) - 1 AS repeats,
        min(received_at) AS first_received_at
    FROM announced WHERE made_at IS NOT NULL GROUP BY ALL
),
delays AS (
    SELECT *, epoch_us(first_received_at) // 1000 - epoch_ms(made_at) AS delay_ms FROM creations
)
SELECT bucket_name, CAST(timezone('UTC', made_at) AS DATE) AS event_day, count(*) AS n_events,
    CAST(sum(repeats) AS BIGINT) AS n_repeats, count(*) FILTER (delay_ms > 3600000) AS n_late,
    max(delay_ms) AS max_delay_ms
FROM delays GROUP BY ALL"""


def decode_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bucket, key, category and URI from each run's two JSON arguments."""
    runs_df = Workspace(spark, data_dir).recorded("job_runs")
    return notifications.decode_descriptors(runs_df.drop("started_at")).distinct()


DECODE_DESCRIPTORS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, bucket_name, object_key, string_split(object_key, '_')[1] AS language_category,
    {_URI_EXPR}
FROM runs"""


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with ObjectCreated events and return each object's match status."""
    workspace = Workspace(spark, data_dir)
    return uploads.reconcile_landing(
        workspace.recorded("landed_files"), workspace.recorded("notifications")
    )


RECONCILE_LANDING_SQL = f"""
WITH {RECORDS_CTES}
SELECT bucket_name, object_key,
    coalesce(uploads, 0) AS n_uploads, coalesce(announcements, 0) AS n_announcements,
    CASE WHEN announcements IS NULL THEN 'unannounced' WHEN uploads IS NULL THEN 'missing'
        ELSE 'matched' END AS status
FROM (SELECT bucket_name, object_key, count(*) AS uploads FROM landed_files GROUP BY ALL)
FULL JOIN (SELECT bucket_name, object_key, count(*) AS announcements FROM announced GROUP BY ALL)
USING (bucket_name, object_key)"""


def job_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's status, matched file, rows added and resulting table row count."""
    workspace = Workspace(spark, data_dir)
    file_stats_df = workspace.recorded_files().with_line_count().describe()
    return uploads.job_run_report(workspace.recorded("job_runs"), file_stats_df)


JOB_RUN_REPORT_SQL = f"""
WITH {LANDED_CTES}, {RUNS_CTE}, {build_resolved_cte("runs", "started_at")}
SELECT run_id,
    CASE WHEN resolved.bucket_name IS NULL OR resolved.object_key IS NULL THEN 'bad_arguments'
        WHEN file_id IS NULL THEN 'not_found' ELSE 'loaded' END AS status,
    file_id, coalesce(data_lines, 0) AS rows_added,
    CAST(sum(coalesce(data_lines, 0)) OVER in_order AS BIGINT) AS table_rows,
    file_id IS NOT NULL AND count(file_id) OVER in_order = 1 AS first_load
FROM resolved LEFT JOIN files USING (file_id)
WINDOW in_order AS (ORDER BY started_at, run_id)"""


def ingest_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file referenced by each run's arguments and return the resulting table."""
    with Workspace(spark, data_dir) as workspace:
        runs_df = workspace.recorded("job_runs")
        triggered.ingest_job_runs(
            runs_df, workspace.landing(), workspace.table, workspace.path("failures")
        )
        return workspace.read()


INGEST_JOB_RUNS_SQL = f"""
WITH {LANDED_CTES}, {RUNS_CTE}, {build_resolved_cte("runs", "started_at")}
SELECT {BUSINESS_COLUMNS}, started_at AS ingest_datetime FROM resolved JOIN landed USING (file_id)"""


def ingest_plain_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's object from an unversioned bucket and return the table and snapshot rows."""
    with Workspace(spark, data_dir) as workspace:
        snapshot_path = workspace.start_table(
            "snapshot_artists", maintenance.snapshot_path(workspace.table)
        )
        runs_df = workspace.recorded("job_runs")
        failures_path = workspace.path("failures")
        triggered.run_jobs(
            runs_df, workspace.buckets(), workspace.start_table(), failures_path
        )
        snapshot_df = read_table(spark, snapshot_path).selectExpr(
            "*", "'snapshot' AS found_in"
        )
        return (
            workspace.read().selectExpr("*", "'table' AS found_in").union(snapshot_df)
        )


_OBJECTS_CTE = r"""
objects AS (
    SELECT * FROM files SEMI JOIN latest USING (file_id)
    WHERE NOT regexp_matches(object_key, '(^|/)\.{0,2}(/|$)')
)"""

INGEST_PLAIN_BUCKET_SQL = f"""
WITH {LANDED_CTES}, {RUNS_CTE}, {_OBJECTS_CTE},
loads AS (
    SELECT file_id, started_at, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS age
    FROM runs JOIN objects USING (bucket_name, object_key)
),
final AS (
    SELECT {STORED_COLUMNS}, NULL AS age FROM stored_artists
    UNION ALL SELECT {BUSINESS_COLUMNS}, started_at, age FROM loads JOIN landed USING (file_id)
)
SELECT {STORED_COLUMNS}, 'table' AS found_in FROM final
UNION ALL SELECT {STORED_COLUMNS}, 'snapshot' FROM final
    WHERE age IS DISTINCT FROM 1 AND EXISTS (FROM loads)
UNION ALL SELECT {STORED_COLUMNS}, 'snapshot' FROM snapshot_artists WHERE NOT EXISTS (FROM loads)"""


def handle_upload_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each notification's object from an unversioned bucket and return the outcomes."""
    with Workspace(spark, data_dir) as workspace:
        deliveries_df = workspace.recorded("notifications")
        return triggered.handle_upload_events(
            deliveries_df, workspace.buckets(), workspace.start_table()
        )


HANDLE_UPLOAD_EVENT_SQL = f"""
WITH {LANDED_CTES}, {RECORDS_CTES}, {_OBJECTS_CTE}
SELECT delivery_id,
    CASE WHEN bucket_name IS NULL OR object_key IS NULL THEN 'bad_event'
        WHEN file_id IS NULL THEN 'not_found' ELSE 'loaded' END AS status,
    bucket_name, object_key, coalesce(data_lines, 0) AS rows_added,
    CAST(sum(coalesce(data_lines, 0)) OVER (ORDER BY notifications.received_at, delivery_id)
        + (SELECT count(*) FROM stored_artists) AS BIGINT) AS table_rows
FROM notifications
LEFT JOIN (FROM records WHERE record_index = 0) USING (delivery_id)
LEFT JOIN objects USING (bucket_name, object_key)"""


def ingest_on_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file referenced by each delivery's first record and return the resulting table."""
    with Workspace(spark, data_dir) as workspace:
        deliveries_df = workspace.recorded("notifications")
        failures_path = workspace.path("failures")
        triggered.ingest_on_notification(
            deliveries_df, workspace.landing(), workspace.table, failures_path
        )
        return workspace.read()


INGEST_ON_NOTIFICATION_SQL = f"""
WITH {LANDED_CTES}, {RECORDS_CTES}, {_FIRST_RECORDS}
SELECT {BUSINESS_COLUMNS}, received_at AS ingest_datetime FROM resolved JOIN landed USING (file_id)"""


def ingest_notified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each object that has an ObjectCreated event once and return the resulting table."""
    return _ingest_notified_objects(spark, data_dir, decode_keys=False)


def _build_ingest_notified_sql(key: str) -> str:
    return f"""
WITH {LANDED_CTES}, {RECORDS_CTES}
SELECT {BUSINESS_COLUMNS}, {INGEST_TIME_EXPR}
FROM landed JOIN latest USING (file_id)
SEMI JOIN (SELECT bucket_name, {key} AS object_key FROM announced)
USING (bucket_name, object_key)"""


INGEST_NOTIFIED_SQL = _build_ingest_notified_sql("object_key")


def ingest_decoded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``ingest_notified``, but URL-decode the object keys before matching."""
    return _ingest_notified_objects(spark, data_dir, decode_keys=True)


INGEST_DECODED_KEYS_SQL = _build_ingest_notified_sql(DECODED_KEY_EXPR)


def ingest_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the uploads that no delivery triggered a load for and return the appended rows."""
    with Workspace(spark, data_dir) as workspace:
        triggered.ingest_missed_files(
            workspace.recorded("notifications"),
            workspace.landing(),
            workspace.start_table(),
            workspace.path("missed"),
            at=LOADED_AT,
            load_id="catch-up",
        )
        return read_load(spark, workspace.table, "catch-up")


INGEST_MISSED_FILES_SQL = f"""
WITH {LANDED_CTES}, {RECORDS_CTES}, {_FIRST_RECORDS}
SELECT {BUSINESS_COLUMNS}, {INGEST_TIME_EXPR} FROM landed ANTI JOIN resolved USING (file_id)"""


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Workspace(spark, data_dir)
        .recorded("notifications")
        .select("delivery_id", "body")
    )


def _ingest_notified_objects(
    spark: SparkSession, data_dir: str, decode_keys: bool
) -> DataFrame:
    with Workspace(spark, data_dir) as workspace:
        triggered.ingest_notified(
            workspace.recorded("notifications"),
            workspace.landing(),
            workspace.table,
            workspace.path("missing"),
            at=LOADED_AT,
            decode_keys=decode_keys,
        )
        return workspace.read()
