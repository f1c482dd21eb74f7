"""Queries for inspecting the stored table: counts, filters, sorting and load history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import columns, counting, history, ordering
from quayside.queries.sql_parts import (
    ARTIST_COLUMNS,
    BUSINESS_COLUMNS,
    INGEST_TIME_EXPR,
    STORED_COLUMNS,
)
from quayside.queries.workspace import CHOSEN_CATEGORY, LOADED_AT, Workspace
from quayside.schemas import ARTIST_KEY, CATEGORY_COLUMN, INDEX_COLUMN, LOAD_TIME_COLUMN
from quayside.sources import table

_ORDER_BY_NAME = f"ORDER BY {STORED_COLUMNS.replace(',', ' NULLS FIRST,')}"


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table unchanged."""
    return table.read_table(
        spark, Workspace(spark, data_dir).recorded_path("stored_artists")
    )


READ_TABLE_SQL = f"SELECT {STORED_COLUMNS} FROM stored_artists"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows."""
    return counting.row_count(_read_stored_artists(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM stored_artists"


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, distinct rows, and distinct rows ignoring the ingest timestamp."""
    return counting.distinct_row_count(_read_stored_artists(spark, data_dir))


DISTINCT_ROW_COUNT_SQL = f"""
SELECT count(*) AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT {STORED_COLUMNS} FROM stored_artists)) AS n_distinct_rows,
    (SELECT count(*) FROM (SELECT DISTINCT {BUSINESS_COLUMNS} FROM stored_artists)) AS n_business_rows
FROM stored_artists"""


def approx_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct row and artist counts per category, to help decide whether to deduplicate."""
    return counting.approx_distinct_rows(_read_stored_artists(spark, data_dir))


def loaded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories in the stored table."""
    return counting.distinct_values(
        _read_stored_artists(spark, data_dir), CATEGORY_COLUMN
    )


LOADED_CATEGORIES_SQL = "SELECT DISTINCT language_category FROM stored_artists"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (category, artist) pairs in the stored table."""
    return counting.distinct_values(
        _read_stored_artists(spark, data_dir), CATEGORY_COLUMN, ARTIST_KEY
    )


DISTINCT_VALUES_SQL = (
    "SELECT DISTINCT language_category, artist_link FROM stored_artists"
)


def filter_equals(
    spark: SparkSession,
    data_dir: str,
    column: str = CATEGORY_COLUMN,
    value: object = CHOSEN_CATEGORY,
) -> DataFrame:
    """Return the stored rows where ``column`` equals ``value``. Filters to one category by default."""
    return columns.filter_equals(_read_stored_artists(spark, data_dir), column, value)


FILTER_EQUALS_SQL = f"{READ_TABLE_SQL} WHERE language_category = '{CHOSEN_CATEGORY}'"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored business rows, dropping the ingest timestamp and any index column."""
    return columns.drop_columns(
        _read_stored_artists(spark, data_dir), INDEX_COLUMN, LOAD_TIME_COLUMN
    )


DROP_COLUMNS_SQL = f"SELECT {BUSINESS_COLUMNS} FROM stored_artists"


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored business rows with a single new ingest timestamp."""
    return columns.stamp_ingest_time(drop_columns(spark, data_dir), LOADED_AT)


STAMP_INGEST_TIME_SQL = (
    f"SELECT {BUSINESS_COLUMNS}, {INGEST_TIME_EXPR} FROM stored_artists"
)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Return up to ``n`` arbitrary stored rows as a preview."""
    return ordering.limit_rows(_read_stored_artists(spark, data_dir), n)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Return the first ``n`` stored rows, ordered by artist name."""
    return ordering.limit_rows(
        _read_stored_artists(spark, data_dir), n, ["artist_name"]
    )


LIMIT_ROWS_SQL = f"{READ_TABLE_SQL} {_ORDER_BY_NAME} LIMIT 25"


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored row a row number, ordered by artist name."""
    file_row_index = F.col("_metadata.row_index")
    return ordering.number_rows(
        _read_stored_artists(spark, data_dir), "artist_name", tie_break=file_row_index
    )


SORT_ROWS_SQL = f"""
SELECT row_number() OVER ({_ORDER_BY_NAME}) AS sort_position, {STORED_COLUMNS} FROM stored_artists"""


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows added, cumulative table row count and a first-load flag, by load and category."""
    return history.ingest_report(_read_stored_artists(spark, data_dir))


INGEST_REPORT_SQL = """
SELECT ingest_datetime, language_category, count(*) AS rows_added,
    CAST(sum(count(*)) OVER by_time AS BIGINT) AS table_rows, rank() OVER by_time = 1 AS first_load
FROM stored_artists GROUP BY ingest_datetime, language_category
WINDOW by_time AS (ORDER BY ingest_datetime)"""


def load_novelty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that were new at load time, by load and category."""
    return history.load_novelty_report(_read_stored_artists(spark, data_dir))


LOAD_NOVELTY_REPORT_SQL = f"""
SELECT ingest_datetime, language_category, CAST(sum(m) AS BIGINT) AS n_rows,
    CAST(sum(greatest(m - coalesce(n, 0), 0)) AS BIGINT) AS new_rows
FROM (
    SELECT {STORED_COLUMNS}, count(*) AS m, sum(count(*)) OVER (
        PARTITION BY {BUSINESS_COLUMNS} ORDER BY ingest_datetime
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n
    FROM stored_artists GROUP BY {STORED_COLUMNS})
GROUP BY ALL"""


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads that exactly duplicate an earlier load, e.g. after a duplicate notification."""
    return history.repeated_loads(_read_stored_artists(spark, data_dir))


REPEATED_LOADS_SQL = f"""
SELECT ingest_datetime, language_category,
    min(ingest_datetime) OVER (PARTITION BY language_category, contents) AS first_ingest_datetime,
    len(contents) AS n_rows
FROM (
    SELECT ingest_datetime, language_category,
        list_sort(list(CAST(json_array({ARTIST_COLUMNS}) AS VARCHAR))) AS contents
    FROM stored_artists GROUP BY ingest_datetime, language_category)
QUALIFY ingest_datetime > first_ingest_datetime"""


def _read_stored_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).recorded("stored_artists")
