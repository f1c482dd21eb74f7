"""Streaming queries. Each processes part of its input, then restarts from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from quayside.queries.sql_parts import (
    BUSINESS_COLUMNS,
    EVENT_TIMESTAMP_EXPR,
    LANDED_CTES,
    RECORDS_CTES,
    build_resolved_cte,
)
from quayside.queries.workspace import Workspace
from quayside.schemas import ARTIST_TABLE_SCHEMA, LOAD_TIME_COLUMN
from quayside.sources.table import table_exists
from quayside.streaming import loads, state


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files into a table as they land and return the table."""
    with Workspace(spark, data_dir) as ws:
        for landing in ws.landing_in_waves():
            loads.ingest_stream(landing, ws.table, ws.path("checkpoint"))
        return _read_streamed_table(ws)


def ingest_new_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the new rows of each arriving file and return the table's business columns."""
    with Workspace(spark, data_dir) as ws:
        ws.start_table()
        for landing in ws.landing_in_waves():
            loads.ingest_new_rows_stream(landing, ws.table, ws.path("checkpoint"))
        return ws.read().drop(LOAD_TIME_COLUMN)


INGEST_NEW_ROWS_STREAM_SQL = f"""
WITH {LANDED_CTES}
SELECT {BUSINESS_COLUMNS} FROM (
    SELECT {BUSINESS_COLUMNS}, row_number() OVER (PARTITION BY {BUSINESS_COLUMNS}) FROM stored_artists
    UNION
    SELECT {BUSINESS_COLUMNS}, row_number() OVER (PARTITION BY {BUSINESS_COLUMNS}, file_id) FROM landed)"""


def ingest_notified_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a notification stream, loading once per creation event, and return the table."""
    with Workspace(spark, data_dir) as ws:
        landing = ws.landing()
        failures_path = ws.path("failures")
        for deliveries in ws.stream_in_waves("notifications", "received_at"):
            checkpoint = ws.path("checkpoint")
            loads.ingest_notified_stream(
                deliveries, landing, ws.table, failures_path, checkpoint
            )
        return _read_streamed_table(ws)


INGEST_NOTIFIED_STREAM_SQL = f"""
WITH {LANDED_CTES}, {RECORDS_CTES},
creations AS (
    SELECT DISTINCT bucket_name, object_key, sequencer, {EVENT_TIMESTAMP_EXPR} AS made_at
    FROM announced WHERE made_at IS NOT NULL
),
{build_resolved_cte("creations", "made_at")}
SELECT {BUSINESS_COLUMNS}, made_at AS ingest_datetime FROM resolved JOIN landed USING (file_id)"""


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running file and row totals per category after all files have landed."""
    with Workspace(spark, data_dir) as ws:
        for landing in ws.landing_in_waves():
            query = state.track_category_totals(
                landing.arrivals(), ws.path("checkpoint")
            )
            query.awaitTermination()
        return state.read_category_totals(spark, ws.path("checkpoint"))


STREAM_CATEGORY_TOTALS_SQL = f"""
WITH {LANDED_CTES}
SELECT language_category, count(*) AS n_files, CAST(sum(data_lines) AS BIGINT) AS n_rows,
    max(landed_at) AS last_landed_at
FROM files GROUP BY ALL"""


def stream_object_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's state (present or removed) after processing all notifications."""
    with Workspace(spark, data_dir) as ws:
        for deliveries in ws.stream_in_waves("notifications", "received_at"):
            state.track_object_state(
                deliveries, ws.path("checkpoint")
            ).awaitTermination()
        return state.read_object_state(spark, ws.path("checkpoint"))


STREAM_OBJECT_STATE_SQL = f"""
WITH {RECORDS_CTES}
SELECT bucket_name, object_key, event_name, starts_with(event_name, 'ObjectCreated:') AS is_present,
    size_bytes, etag
FROM (SELECT *, ltrim(lower(sequencer), '0') AS digits FROM records)
WHERE regexp_matches(event_name, '^Object(Created|Removed):')
    AND bucket_name IS NOT NULL AND object_key IS NOT NULL
    AND regexp_full_match(sequencer, '[0-9A-Fa-f]+')
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, object_key
    ORDER BY length(digits) DESC, digits DESC, delivery_id DESC, record_index DESC) = 1"""


def _read_streamed_table(ws: Workspace) -> DataFrame:
    """Read the sink table, or return an empty DataFrame if no data has arrived to create it."""
    if table_exists(ws.spark, ws.table):
        return ws.read()
    return ws.spark.createDataFrame([], ARTIST_TABLE_SCHEMA)
