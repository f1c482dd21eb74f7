"""Queries that ingest an entire landing folder into a table."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.csv_text import Quoting
from quayside.plans import checked, loads, merges
from quayside.queries.sql_parts import (
    ARTIST_COLUMNS,
    BUSINESS_COLUMNS,
    EVENT_TIMESTAMP_EXPR,
    KEY_CATEGORY_EXPR,
    LANDED_CTES,
    DECODED_KEY_EXPR,
    RECORDS_CTES,
    INGEST_TIME_EXPR,
    STORED_COLUMNS,
    TYPED_CELLS,
)
from quayside.queries.workspace import CHOSEN_CATEGORY, LOADED_AT, Workspace
from quayside.schemas import ARTIST_CSV_SCHEMA, LOAD_TIME_COLUMN


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of all landed files and return the new table."""
    with Workspace(spark, data_dir) as ws:
        loads.ingest_files(ws.landing(), ws.table, at=LOADED_AT)
        return ws.read()


INGEST_FILES_SQL = (
    f"WITH {LANDED_CTES} SELECT {BUSINESS_COLUMNS}, {INGEST_TIME_EXPR} FROM landed"
)


def ingest_append_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the existing table, append all landed files and return the table."""
    with Workspace(spark, data_dir) as ws:
        loads.ingest_files(
            ws.landing(), ws.start_table(), at=LOADED_AT, take_snapshot=True
        )
        return ws.read()


INGEST_APPEND_WITH_SNAPSHOT_SQL = f"""
{INGEST_FILES_SQL} UNION ALL SELECT {STORED_COLUMNS} FROM stored_artists"""


def ingest_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the landed rows missing from the existing table and return the table."""
    with Workspace(spark, data_dir) as ws:
        loads.ingest_new_rows(ws.landing(), ws.start_table(), at=LOADED_AT)
        return ws.read()


INGEST_NEW_ROWS_SQL = f"""
WITH {LANDED_CTES}
SELECT {STORED_COLUMNS} FROM stored_artists
UNION ALL
SELECT *, {INGEST_TIME_EXPR}
FROM (SELECT {BUSINESS_COLUMNS} FROM landed EXCEPT ALL SELECT {BUSINESS_COLUMNS} FROM stored_artists)"""


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load halfway, resume it, run it once more and return the table."""
    with Workspace(spark, data_dir) as ws:
        landing = ws.landing()
        table_path = ws.start_table()
        loads.ingest_pending(landing, table_path, steps=2, stop_after=1)
        loads.ingest_pending(landing, table_path)
        loads.ingest_pending(landing, table_path)
        return ws.read()


INGEST_RESUME_AFTER_STOP_SQL = f"""
WITH {LANDED_CTES}
SELECT {STORED_COLUMNS} FROM stored_artists UNION ALL SELECT {BUSINESS_COLUMNS}, landed_at FROM landed"""


def ingest_quoted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load spreadsheet exports with doubled quotes and multiline values and return the table."""
    with Workspace(spark, data_dir) as ws:
        landing = ws.landing("quoted_files")
        loads.ingest_files(landing, ws.table, quoting=Quoting.DOUBLED, at=LOADED_AT)
        return ws.read()


INGEST_QUOTED_FILES_SQL = rf"""
WITH records AS (
    SELECT {KEY_CATEGORY_EXPR} AS language_category, unnest(list_filter(
        regexp_extract_all(
            regexp_replace(content, '^\x{{FEFF}}', ''),
            '("([^"]|"")*"|[^,\r\n]*)(,("([^"]|"")*"|[^,\r\n]*))*'),
        lambda record: record <> '')[2:]) AS record
    FROM quoted_files
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS cells
    FROM records
)
SELECT {BUSINESS_COLUMNS}, {INGEST_TIME_EXPR} FROM (SELECT *, {TYPED_CELLS} FROM split)"""


def ingest_header_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files, rejecting those with an unexpected header, and return each file's status."""
    with Workspace(spark, data_dir) as ws:
        checked.ingest_header_checked(
            ws.landing(), ws.table, ws.path("files"), at=LOADED_AT
        )
        report_df = ws.read("files")
        return report_df.select(
            "file_id", "status", "header_fields", "data_lines", "rows_loaded"
        )


INGEST_HEADER_CHECKED_SQL = f"""
WITH {LANDED_CTES},
headers AS (
    SELECT *, list_transform(names, lambda name: coalesce(name, '')) AS found,
        {["", *ARTIST_CSV_SCHEMA.names[1:]]} AS expected
    FROM files
)
SELECT file_id,
    CASE
        WHEN header_line IS NULL THEN 'empty'
        WHEN found = expected THEN 'loaded'
        WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
        ELSE 'mismatch'
    END AS status,
    CAST(coalesce(len(found), 0) AS INTEGER) AS header_fields, data_lines,
    if(status = 'loaded', data_lines, 0) AS rows_loaded
FROM headers"""


def ingest_by_header_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files, mapping columns by header name, and return the new table."""
    with Workspace(spark, data_dir) as ws:
        rejected_path = ws.path("refused")
        checked.ingest_by_header_name(
            ws.landing(), ws.table, rejected_path, at=LOADED_AT
        )
        return ws.read()


INGEST_BY_HEADER_NAME_SQL = f"""
WITH {LANDED_CTES},
reordered AS (
    SELECT files.language_category,
        list_transform({ARTIST_CSV_SCHEMA.names}, lambda name: cells[list_position(names, name)]) AS cells
    FROM lines JOIN files USING (file_id) WHERE list_has_all(names, {ARTIST_CSV_SCHEMA.names[1:]})
)
SELECT {BUSINESS_COLUMNS}, {INGEST_TIME_EXPR} FROM (SELECT *, {TYPED_CELLS} FROM reordered)"""


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files and return the union of the loaded rows and the quarantined malformed lines."""
    with Workspace(spark, data_dir) as ws:
        quarantine_path = ws.path("quarantine")
        checked.ingest_with_quarantine(
            ws.landing(), ws.table, quarantine_path, at=LOADED_AT
        )
        loaded_df = ws.read().drop(LOAD_TIME_COLUMN)
        return loaded_df.unionByName(ws.read("quarantine"), allowMissingColumns=True)


INGEST_WITH_QUARANTINE_SQL = f"""
WITH {LANDED_CTES}
SELECT {BUSINESS_COLUMNS},
    CASE
        WHEN len(cells) <> 14 THEN 'field_count'
        WHEN list_count([cells[1], cells[3], cells[4], cells[9], cells[11], cells[12]])
            > list_count([_c0, popularity, followers, top_track_popularity, top_track_duration_ms,
                CAST(top_track_explicit AS INTEGER)]) THEN 'bad_value'
    END AS reason,
    if(reason IS NULL, NULL, file_id) AS file_id, if(reason IS NULL, NULL, line) AS raw_line
FROM landed"""


def reload_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one category with its latest landed files and return the table."""
    with Workspace(spark, data_dir) as ws:
        merges.reload_category(
            ws.landing(), ws.start_table(), CHOSEN_CATEGORY, at=LOADED_AT
        )
        return ws.read()


RELOAD_CATEGORY_SQL = f"""
WITH {LANDED_CTES}
SELECT {STORED_COLUMNS} FROM stored_artists WHERE language_category <> '{CHOSEN_CATEGORY}'
UNION ALL
SELECT {BUSINESS_COLUMNS}, {INGEST_TIME_EXPR} FROM landed JOIN latest USING (file_id)
WHERE language_category = '{CHOSEN_CATEGORY}'"""


def ingest_replace_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental loads and return the rows from each object's latest upload."""
    with Workspace(spark, data_dir) as ws:
        for landing in ws.landing_in_waves():
            merges.ingest_replace_reuploads(landing, ws.table)
        return ws.read()


INGEST_REPLACE_REUPLOADS_SQL = f"""
WITH {LANDED_CTES}
SELECT {BUSINESS_COLUMNS}, landed_at AS ingest_datetime, bucket_name, object_key
FROM landed JOIN latest USING (file_id)"""


def ingest_apply_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each object's latest upload, apply later removal events and return the table."""
    with Workspace(spark, data_dir) as ws:
        merges.ingest_replace_reuploads(ws.landing(), ws.table)
        merges.apply_removals(ws.recorded("notifications"), ws.table)
        return ws.read()


INGEST_APPLY_REMOVALS_SQL = f"""
WITH {RECORDS_CTES},
removals AS (
    SELECT bucket_name AS bucket, {DECODED_KEY_EXPR} AS key, {EVENT_TIMESTAMP_EXPR} AS removed_at
    FROM records WHERE starts_with(event_name, 'ObjectRemoved:')
)
SELECT * FROM ({INGEST_REPLACE_REUPLOADS_SQL})
ANTI JOIN removals ON bucket_name = bucket AND object_key = key AND ingest_datetime <= removed_at"""


def upsert_current_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stored rows, then landed rows, and return the latest row per artist and category."""
    with Workspace(spark, data_dir) as ws:
        merges.upsert_rows(ws.recorded("stored_artists"), ws.table)
        merges.upsert_files(ws.landing(), ws.table)
        return ws.read()


UPSERT_CURRENT_ARTISTS_SQL = f"""
SELECT * FROM ({INGEST_RESUME_AFTER_STOP_SQL}) WHERE artist_link IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY artist_link, language_category
    ORDER BY ingest_datetime DESC,
        {ARTIST_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1"""
