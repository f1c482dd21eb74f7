"""Read-only comparisons between landed files and a table. A missing table is treated as empty."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.operators import dry_run, setops
from quayside.operators.columns import align_columns, drop_columns, tag_category
from quayside.operators.sql import except_all_sql
from quayside.plans.batch import business_rows
from quayside.schemas import ARTIST_CSV_SCHEMA, CATEGORY_COLUMN, LOAD_TIME_COLUMN
from quayside.scratch import materialize
from quayside.sources.csv_files import CsvFiles
from quayside.sources.table import read_table, table_exists

# Pruning before the shuffle pays off when the table is large, both absolutely and relative to the files.
_LARGE_TABLE_BYTES = 1 << 30
_TABLE_TO_FILES = 4


def find_new_rows(
    files: CsvFiles, table: str, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Return the files' business rows that are not yet in the table (EXCEPT ALL semantics)."""
    return setops.except_all(
        *_prepare_comparison(business_rows(files, layout), files, table)
    )


def find_new_rows_sql(
    files: CsvFiles, table: str, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Run ``find_new_rows`` as SQL over the temporary views ``landed_rows`` and ``stored_rows``."""
    landed_df = business_rows(files, layout)
    return except_all_sql(
        landed_df.sparkSession, landed_df, _read_aligned_table(landed_df, table)
    )


def find_new_rows_per_file(
    files: CsvFiles, table: str, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Return the rows that would be appended if each file's new rows were loaded sequentially.

    The number of duplicates added for a row never exceeds the line count of a single file. If one
    task can parse that file, one task can also generate the duplicates, so they are distributed
    across tasks only when an input file is split.
    """
    landed_df = business_rows(files, layout, keep=["file_id"])
    landed_df, stored_df = _prepare_comparison(landed_df, files, table, "file_id")
    return setops.except_all_per_source(
        landed_df, stored_df, "file_id", spread=files.any_split
    )


def find_dropped_rows(
    files: CsvFiles, table: str, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Return the stored business rows that are missing from the files (EXCEPT ALL semantics)."""
    landed_df = business_rows(files, layout)
    return setops.except_all(_read_aligned_table(landed_df, table), landed_df)


def merge_distinct_rows(
    files: CsvFiles, table: str, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Return the deduplicated union of the business rows in the files and the table."""
    landed_df = business_rows(files, layout)
    return setops.union_distinct(landed_df, _read_aligned_table(landed_df, table))


def file_load_status(
    files: CsvFiles, table: str, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Count total and new rows per file, comparing each file with the table independently."""
    landed_df = business_rows(files, layout, keep=["file_id"])
    file_categories_df = tag_category(files.describe()).select(
        "file_id", CATEGORY_COLUMN
    )
    landed_df, stored_df = _prepare_comparison(landed_df, files, table, "file_id")
    return dry_run.get_file_load_status(file_categories_df, landed_df, stored_df)


def classify_new_rows(
    files: CsvFiles, table: str, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Count the files' new rows by category and by the reason they are new."""
    landed_df = business_rows(files, layout)
    return dry_run.classify_new_rows(landed_df, _read_aligned_table(landed_df, table))


def _read_aligned_table(landed_df: DataFrame, table: str) -> DataFrame:
    spark = landed_df.sparkSession
    if not table_exists(spark, table):
        return landed_df.limit(0)
    return align_columns(
        drop_columns(read_table(spark, table), LOAD_TIME_COLUMN), landed_df.schema
    )


def _prepare_comparison(
    landed_df: DataFrame, files: CsvFiles, table: str, *source_only_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the landed rows and the stored business rows, pruned at most of non-matching rows.

    When the files are small relative to a large table, they are parsed and materialized up front.
    This avoids shuffling the whole table and scanning unrelated categories.
    """
    stored_df = _read_aligned_table(landed_df.drop(*source_only_columns), table)
    if _estimate_scan_bytes(stored_df) < max(
        _LARGE_TABLE_BYTES, _TABLE_TO_FILES * files.min_bytes
    ):
        return landed_df, stored_df
    landed_df = materialize(landed_df, "landed")
    return landed_df, setops.prune_history(
        stored_df, landed_df.drop(*source_only_columns), CATEGORY_COLUMN
    )


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which reuses the scan's existing file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
