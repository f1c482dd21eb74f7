"""Shared load steps: cast columns, tag the category, drop the index and add the load time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.functions.csv_text import Quoting
from quayside.operators.columns import (
    LoadTime,
    select_columns,
    stamp_ingest_time,
    tag_category,
)
from quayside.schemas import (
    ARTIST_CSV_SCHEMA,
    CATEGORY_COLUMN,
    INDEX_COLUMN,
    LOAD_TIME_COLUMN,
    UPLOAD_ID_COLUMNS,
)
from quayside.sources.csv_files import CsvFiles

# Name of the ledger that tracks a table's processed uploads.
UPLOAD_LEDGER = "uploads"


def business_rows(
    files: CsvFiles,
    layout: StructType = ARTIST_CSV_SCHEMA,
    quoting: Quoting = Quoting.BACKSLASH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse files into typed rows for comparison, with their category and without the index.

    ``keep`` lists the file metadata columns to retain on each row.
    """
    return select_stored_columns(
        files.per_file(tag_category).typed(layout, quoting), layout, keep
    )


def parse_with_load_time(
    files: CsvFiles,
    load_time: LoadTime,
    layout: StructType = ARTIST_CSV_SCHEMA,
    quoting: Quoting = Quoting.BACKSLASH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse files into rows for storage: business rows plus ``load_time``."""
    timestamped_files = files.per_file(
        lambda file_metadata: stamp_ingest_time(file_metadata, load_time)
    )
    return business_rows(timestamped_files, layout, quoting, [LOAD_TIME_COLUMN, *keep])


def select_stored_columns(
    parsed: DataFrame, layout: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``layout`` columns except the index, then the category, then ``keep``."""
    return select_columns(
        parsed, [*get_stored_schema(layout).names, CATEGORY_COLUMN, *keep]
    )


def get_stored_schema(layout: StructType) -> StructType:
    return StructType([field for field in layout if field.name != INDEX_COLUMN])


def build_upload_ledger_entries(uploads: DataFrame) -> dict[str, DataFrame]:
    """Build the ledger entries that mark these uploads as processed for later jobs."""
    return {UPLOAD_LEDGER: uploads.select(*UPLOAD_ID_COLUMNS)}
