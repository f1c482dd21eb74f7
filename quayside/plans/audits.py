"""Read-only reports for auditing a landing area before its files are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.operators import headers, parsing, uploads
from quayside.operators.columns import tag_category
from quayside.operators.skew import get_task_count
from quayside.schemas import (
    ARTIST_CSV_SCHEMA,
    CATEGORY_COLUMN,
    OBJECT_ID_COLUMNS,
    UPLOAD_ID_COLUMNS,
)
from quayside.sources.contents import hash_files, with_decompression_error
from quayside.sources.landing import Landing


def list_landed_files(landing: Landing) -> DataFrame:
    """List each object with the size and time of its latest upload, without opening any files."""
    latest = uploads.get_latest_uploads(landing.listing().drop("path"))
    return latest.selectExpr(
        *OBJECT_ID_COLUMNS, "size_bytes", "landed_at AS modified_at"
    )


def header_drift_report(
    landing: Landing, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Report each distinct header among the uploads and how it differs from the expected schema."""
    file_metadata = landing.files().with_header().with_line_count().describe()
    return headers.header_drift_report(file_metadata, layout)


def cell_error_profile(
    landing: Landing, layout: StructType = ARTIST_CSV_SCHEMA
) -> DataFrame:
    """Count the cells that a load would silently convert to null, per category and typed field."""
    lines = landing.files().per_file(tag_category).lines()
    return parsing.profile_cell_errors(lines, layout, by=CATEGORY_COLUMN)


def duplicate_uploads(landing: Landing) -> DataFrame:
    """Return uploads whose content duplicates an earlier upload, under any object key."""
    repartitioned = landing.uploads().repartition(get_task_count(landing.spark))
    return uploads.find_duplicate_uploads(hash_files(repartitioned))


def damaged_uploads(landing: Landing) -> DataFrame:
    """Return compressed uploads that cannot be fully decompressed, with the error in ``damage``."""
    repartitioned = landing.uploads().repartition(get_task_count(landing.spark))
    return (
        with_decompression_error(repartitioned)
        .filter("damage IS NOT NULL")
        .select(*UPLOAD_ID_COLUMNS, "damage")
    )


def reconcile_landing(landing: Landing, deliveries: DataFrame) -> DataFrame:
    """Report each object that has an upload or a create event, and whether it has both."""
    return uploads.reconcile_landing(landing.listing(), deliveries)
