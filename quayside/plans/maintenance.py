"""Table maintenance: snapshots, rollbacks, repairs and rewrites."""

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folder import Folder
from quayside.operators.columns import stamp_ingest_time
from quayside.operators.copies import earliest_copies
from quayside.operators.history import build_change_history, repeated_loads
from quayside.operators.setops import reconcile_copy, except_all
from quayside.schemas import ARTIST_KEY, CATEGORY_COLUMN, LOAD_ID_COLUMNS
from quayside.scratch import materialize, scratch_scope
from quayside.sources.listing import list_files
from quayside.sources.publish import REPLACED
from quayside.sources.table import (
    LoadResult,
    RewriteResult,
    append_or_create,
    copy_table,
    delete_matching,
    overwrite_table,
    read_table,
    read_unshared_files,
    rewrite_table,
    table_exists,
    list_table_files,
)

log = logging.getLogger(__name__)

# A snapshot is stored next to its table, with this prefix added to the table name.
SNAPSHOT_PREFIX = "ReadOnly__"

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class CompactionResult:
    files_before: int
    files_after: int


def snapshot_path(table: str) -> str:
    parent, separator, name = table.rstrip("/").rpartition("/")
    return f"{parent}{separator}{SNAPSHOT_PREFIX}{name}"


def snapshot_table(spark: SparkSession, table: str, snapshot: str | None = None) -> str:
    """Replace a table's snapshot with its current contents, and return the snapshot's path.

    Later loads do not affect the snapshot. Only data loaded since the previous snapshot is copied.
    """
    snapshot = snapshot or snapshot_path(table)
    copy_table(spark, table, snapshot)
    return snapshot


def restore_snapshot(
    spark: SparkSession, table: str, snapshot: str | None = None
) -> None:
    """Roll a table back to its snapshot.

    Rolled-back loads remain recorded as processed, so that a retry or a scheduled job does not
    immediately reapply them.
    """
    copy_table(spark, snapshot or snapshot_path(table), table)


def recover_lost_rows(
    spark: SparkSession, table: str, snapshot: str | None = None
) -> LoadResult:
    """Append snapshot rows missing from the table (``EXCEPT ALL`` semantics), keeping later loads.

    Files shared by the table and the snapshot cannot affect the difference and are not read.
    """
    snapshot = snapshot or snapshot_path(table)
    missing_rows = read_unshared_files(spark, snapshot, table)
    if table_exists(spark, table):
        missing_rows = except_all(
            missing_rows, read_unshared_files(spark, table, snapshot)
        )
    return append_or_create(missing_rows, table)


def deduplicate_table(spark: SparkSession, table: str) -> RewriteResult:
    """Deduplicate business rows, keeping the earliest load time of each."""
    return rewrite_table(spark, table, earliest_copies)


@scratch_scope()
def remove_repeated_loads(spark: SparkSession, table: str) -> RewriteResult:
    """Delete loads that duplicate an entire earlier load.

    More conservative than ``deduplicate_table``: duplicate rows within a file, or shared by two
    otherwise different files, are preserved.
    """
    duplicate_loads = materialize(
        repeated_loads(read_table(spark, table)).select(*LOAD_ID_COLUMNS), "repeats"
    )
    return delete_matching(table, duplicate_loads, list(LOAD_ID_COLUMNS))


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact files smaller than half of ``target_bytes`` into files of about ``target_bytes``.

    Larger files are not read, so the cost scales with the data loaded since the last compaction
    rather than with table size. Output files are range-partitioned by category, so that a later
    scan or reload of one category can skip most of them.
    """
    file_sizes = dict(list_table_files(spark, table).collect())
    small_files = [name for name, size in file_sizes.items() if size < target_bytes / 2]
    num_output_files = math.ceil(sum(map(file_sizes.get, small_files)) / target_bytes)
    if 0 < num_output_files < len(small_files):
        rewrite_table(
            spark,
            table,
            lambda df: _cluster_by_category(df, num_output_files),
            small_files,
        )
    result = CompactionResult(len(file_sizes), list_table_files(spark, table).count())
    log.info(
        "%s: compacted %d files into %d", table, result.files_before, result.files_after
    )
    return result


def list_replaced_files(
    spark: SparkSession,
    table: str,
    retention_days: float = 30,
    at: datetime | None = None,
) -> DataFrame:
    """List files replaced by rewrites, flagging those ``expired`` as of ``at`` (default: now).

    Neither the table nor its snapshot reads these files. The library never deletes files written
    by an earlier run: pass the expired paths to the storage system's own cleanup job.
    """
    replaced_files = list_files(spark, [Folder(spark, table).child(REPLACED)])
    path_timestamp = r"timestamp_millis(try_cast(regexp_extract(path, r'-[0-9a-f]{32}@(\d+)/') AS bigint))"
    file_metadata = replaced_files.selectExpr(
        "path", "size_bytes", f"nvl({path_timestamp}, modified_at) AS replaced_at"
    )
    age_days = (F.unix_millis("now") - F.unix_millis("replaced_at")) / 86_400_000
    timestamped_files = stamp_ingest_time(file_metadata, at, "now")
    return timestamped_files.withColumn("expired", age_days > retention_days).drop(
        "now"
    )


@scratch_scope()
def write_change_history(
    spark: SparkSession, table: str, history: str, artist: str = ARTIST_KEY
) -> RewriteResult:
    """Overwrite ``history`` with each artist's versions per category and their validity intervals."""
    return overwrite_table(
        build_change_history(read_table(spark, table), artist), history
    )


def verify_table_copy(spark: SparkSession, table: str, copy: str) -> DataFrame:
    """Write a table's rows to another folder and reconcile the copy with the source, value by value."""
    if table_exists(spark, copy):
        raise FileExistsError(f"{copy} already holds data")
    source = read_table(spark, table)
    append_or_create(source, copy)
    return reconcile_copy(source, read_table(spark, copy))


def _cluster_by_category(df: DataFrame, num_files: int) -> DataFrame:
    if CATEGORY_COLUMN not in df.columns:
        return df.coalesce(num_files)
    if num_files == 1:
        return df.coalesce(1).sortWithinPartitions(CATEGORY_COLUMN)
    # Split large categories by source file and row index, which distinguish even duplicate rows.
    row_position = F.struct("_metadata.file_name", "_metadata.row_index")
    partitioned = df.withColumn("_place", row_position).repartitionByRange(
        num_files, CATEGORY_COLUMN, "_place"
    )
    return partitioned.drop("_place").sortWithinPartitions(CATEGORY_COLUMN)
