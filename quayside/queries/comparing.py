"""Read-only queries that compare and merge the landed files, the table and its snapshot."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import setops, sql, uploads
from quayside.operators.columns import filter_equals
from quayside.operators.ordering import number_first_rows
from quayside.plans import previews
from quayside.queries.sql_parts import (
    BUSINESS_COLUMNS,
    KEY_CATEGORY_EXPR,
    LANDED_CTES,
    STORED_COLUMNS,
)
from quayside.queries.workspace import CHOSEN_CATEGORY, Workspace
from quayside.schemas import CATEGORY_COLUMN, LOAD_TIME_COLUMN


def find_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows that are not yet in the table (EXCEPT ALL semantics)."""
    workspace = Workspace(spark, data_dir)
    return previews.find_new_rows(
        workspace.landing().files(), workspace.recorded_path()
    )


def find_new_rows_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``find_new_rows``, using a SQL query over two views."""
    workspace = Workspace(spark, data_dir)
    return previews.find_new_rows_sql(
        workspace.landing().files(), workspace.recorded_path()
    )


FIND_NEW_ROWS_SQL = f"""
WITH {LANDED_CTES} SELECT {BUSINESS_COLUMNS} FROM landed EXCEPT ALL SELECT {BUSINESS_COLUMNS} FROM stored_artists"""


def find_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that are missing from the landed files (EXCEPT ALL semantics)."""
    workspace = Workspace(spark, data_dir)
    return previews.find_dropped_rows(
        workspace.recorded_files(), workspace.recorded_path()
    )


FIND_DROPPED_ROWS_SQL = f"""
WITH {LANDED_CTES} SELECT {BUSINESS_COLUMNS} FROM stored_artists EXCEPT ALL SELECT {BUSINESS_COLUMNS} FROM landed"""


def merge_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the business rows in the landed files and the table."""
    workspace = Workspace(spark, data_dir)
    return previews.merge_distinct_rows(
        workspace.landing().files(), workspace.recorded_path()
    )


MERGE_DISTINCT_ROWS_SQL = f"""
WITH {LANDED_CTES} SELECT {BUSINESS_COLUMNS} FROM landed UNION SELECT {BUSINESS_COLUMNS} FROM stored_artists"""


def category_first_by_name(
    spark: SparkSession, data_dir: str, category: str = CHOSEN_CATEGORY, n: int = 20
) -> DataFrame:
    """Return a category's first ``n`` distinct rows by artist name, to spot-check a merge."""
    workspace = Workspace(spark, data_dir)
    merged_df = previews.merge_distinct_rows(
        workspace.recorded_files(), workspace.recorded_path()
    )
    return number_first_rows(
        filter_equals(merged_df, CATEGORY_COLUMN, category), n, "artist_name"
    )


CATEGORY_FIRST_BY_NAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {BUSINESS_COLUMNS.replace(",", " NULLS FIRST,")}) AS INTEGER)
    AS sort_position, *
FROM ({MERGE_DISTINCT_ROWS_SQL}) WHERE language_category = '{CHOSEN_CATEGORY}'
QUALIFY sort_position <= 20"""


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and new rows per landed file, comparing each with the table independently."""
    workspace = Workspace(spark, data_dir)
    return previews.file_load_status(
        workspace.recorded_files(), workspace.recorded_path()
    )


FILE_LOAD_STATUS_SQL = f"""
WITH {LANDED_CTES},
per_file AS (SELECT file_id, row({BUSINESS_COLUMNS}) AS artist, count(*) AS m FROM landed GROUP BY ALL),
held AS (SELECT row({BUSINESS_COLUMNS}) AS artist, count(*) AS n FROM stored_artists GROUP BY ALL)
SELECT file_id, language_category, CAST(coalesce(sum(m), 0) AS BIGINT) AS n_rows,
    CAST(sum(greatest(m - coalesce(n, 0), 0)) AS BIGINT) AS new_rows
FROM files LEFT JOIN per_file USING (file_id)
LEFT JOIN held ON per_file.artist IS NOT DISTINCT FROM held.artist
GROUP BY ALL"""


def classify_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new landed rows by category and by the reason they are new."""
    workspace = Workspace(spark, data_dir)
    return previews.classify_new_rows(
        workspace.recorded_files(), workspace.recorded_path()
    )


CLASSIFY_NEW_ROWS_SQL = f"""
SELECT language_category,
    CASE
        WHEN json_array({BUSINESS_COLUMNS}) IN (SELECT json_array({BUSINESS_COLUMNS}) FROM stored_artists)
            THEN 'extra_copy'
        WHEN artist_link IS NULL THEN 'no_link'
        WHEN json_array(artist_link, language_category)
            IN (SELECT json_array(artist_link, language_category) FROM stored_artists)
            THEN 'changed'
        WHEN artist_link IN (SELECT artist_link FROM stored_artists) THEN 'other_category'
        ELSE 'new_artist'
    END AS reason,
    count(*) AS n_rows
FROM ({FIND_NEW_ROWS_SQL}) GROUP BY language_category, reason"""


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that duplicate an earlier upload's content, regardless of object key."""
    duplicates_df = uploads.find_duplicate_uploads(
        Workspace(spark, data_dir).recorded("landed_files")
    )
    return duplicates_df.select(
        "file_id", "first_file_id", "same_object", "same_category"
    )


DUPLICATE_UPLOADS_SQL = f"""
SELECT file_id, first_value(file_id) OVER same AS first_file_id,
    [bucket_name, object_key] = first_value([bucket_name, object_key]) OVER same AS same_object,
    {KEY_CATEGORY_EXPR} = first_value({KEY_CATEGORY_EXPR}) OVER same AS same_category
FROM landed_files
WINDOW same AS (PARTITION BY content ORDER BY landed_at, file_id)
QUALIFY file_id <> first_file_id"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added to or removed from the table since its snapshot."""
    return setops.snapshot_diff(*_read_table_and_snapshot(spark, data_dir))


_TABLE_AND_SNAPSHOT_SUBQUERY = f"""(
    SELECT {STORED_COLUMNS}, true AS in_table FROM stored_artists
    UNION ALL SELECT {STORED_COLUMNS}, false FROM snapshot_artists)"""

SNAPSHOT_DIFF_SQL = f"""
SELECT {STORED_COLUMNS}, count(*) FILTER (in_table) AS table_copies,
    count(*) FILTER (NOT in_table) AS snapshot_copies
FROM {_TABLE_AND_SNAPSHOT_SUBQUERY} GROUP BY ALL HAVING table_copies <> snapshot_copies"""

_ROWS_PER_CATEGORY_QUERY = """
SELECT language_category, ifnull(now.n, 0) AS table_rows, ifnull(before.n, 0) AS snapshot_rows
FROM (SELECT language_category, count(*) AS n FROM artists GROUP BY ALL) AS now
FULL JOIN (SELECT language_category, count(*) AS n FROM artists_snapshot GROUP BY ALL) AS before
USING (language_category)
"""


def sql_over_views(
    spark: SparkSession, data_dir: str, query: str = _ROWS_PER_CATEGORY_QUERY
) -> DataFrame:
    """Query the ``artists`` and ``artists_snapshot`` views. Counts rows per category by default."""
    table_df, snapshot_df = _read_table_and_snapshot(spark, data_dir)
    return sql.sql_over_views(
        spark, query, artists=table_df, artists_snapshot=snapshot_df
    )


SQL_OVER_VIEWS_SQL = f"""
SELECT language_category, count(*) FILTER (in_table) AS table_rows,
    count(*) FILTER (NOT in_table) AS snapshot_rows
FROM {_TABLE_AND_SNAPSHOT_SUBQUERY} GROUP BY ALL"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the table and its snapshot, keeping duplicates."""
    return setops.union_all(*_read_table_and_snapshot(spark, data_dir))


UNION_ALL_SQL = f"SELECT {STORED_COLUMNS} FROM {_TABLE_AND_SNAPSHOT_SUBQUERY}"


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the business rows in the table and its snapshot."""
    return setops.union_distinct(
        *_read_table_and_snapshot(spark, data_dir), ignore=[LOAD_TIME_COLUMN]
    )


UNION_DISTINCT_SQL = (
    f"SELECT DISTINCT {BUSINESS_COLUMNS} FROM {_TABLE_AND_SNAPSHOT_SUBQUERY}"
)


def except_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business rows added to the table since its snapshot, keeping duplicates."""
    return setops.except_all(
        *_read_table_and_snapshot(spark, data_dir), ignore=[LOAD_TIME_COLUMN]
    )


def except_all_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``except_all``, using a SQL query over two views."""
    return sql.except_all_sql(
        spark, *_read_table_and_snapshot(spark, data_dir), ignore=[LOAD_TIME_COLUMN]
    )


EXCEPT_ALL_SQL = f"""
SELECT {BUSINESS_COLUMNS} FROM stored_artists EXCEPT ALL SELECT {BUSINESS_COLUMNS} FROM snapshot_artists"""


def _read_table_and_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir)
    return workspace.recorded("stored_artists"), workspace.recorded("snapshot_artists")
