"""Table maintenance queries: snapshots, rollbacks, repairs and rewrites."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folder import Folder
from quayside.plans import loads, maintenance
from quayside.queries.inspecting import REPEATED_LOADS_SQL
from quayside.queries.sql_parts import ARTIST_COLUMNS, BUSINESS_COLUMNS, STORED_COLUMNS
from quayside.queries.workspace import LOADED_AT, Workspace
from quayside.schemas import LOAD_TIME_COLUMN
from quayside.sources import table

_ROWS_PER_DAILY_FILE = 50_000
_MIN_TARGET_BYTES = 1 << 20


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an existing snapshot, run another load and return the new snapshot."""
    with _with_table_and_snapshot(spark, data_dir) as ws:
        snapshot_path = maintenance.snapshot_table(spark, ws.table)
        loads.ingest_files(ws.landing(), ws.table, at=LOADED_AT)
        return table.read_table(spark, snapshot_path)


SNAPSHOT_TABLE_SQL = f"SELECT {STORED_COLUMNS} FROM stored_artists"


def restore_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the table back to its snapshot and return the result."""
    ws = _with_table_and_snapshot(spark, data_dir)
    maintenance.restore_snapshot(spark, ws.table)
    return ws.read()


RESTORE_SNAPSHOT_SQL = f"SELECT {STORED_COLUMNS} FROM snapshot_artists"


def recover_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore rows that exist only in the snapshot and return the table."""
    ws = _with_table_and_snapshot(spark, data_dir)
    maintenance.recover_lost_rows(spark, ws.table)
    return ws.read()


RECOVER_LOST_ROWS_SQL = f"""
{SNAPSHOT_TABLE_SQL} UNION ALL ({RESTORE_SNAPSHOT_SQL} EXCEPT ALL {SNAPSHOT_TABLE_SQL})"""


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table from the snapshot, overwrite it with the stored rows and return it."""
    ws = Workspace(spark, data_dir)
    table.overwrite_table(
        ws.recorded("stored_artists"), ws.start_table("snapshot_artists")
    )
    return ws.read()


OVERWRITE_TABLE_SQL = f"SELECT {STORED_COLUMNS} FROM stored_artists"


def deduplicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table in place on its business columns and return it."""
    ws = Workspace(spark, data_dir)
    maintenance.deduplicate_table(spark, ws.start_table())
    return ws.read()


DEDUPLICATE_TABLE_SQL = f"""
SELECT {BUSINESS_COLUMNS}, min(ingest_datetime) AS ingest_datetime FROM stored_artists GROUP BY ALL"""


def remove_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove loads that fully duplicate an earlier load and return the table."""
    ws = Workspace(spark, data_dir)
    maintenance.remove_repeated_loads(spark, ws.start_table())
    return ws.read()


REMOVE_REPEATED_LOADS_SQL = f"""
SELECT {STORED_COLUMNS} FROM stored_artists
ANTI JOIN ({REPEATED_LOADS_SQL}) USING (ingest_datetime, language_category)"""


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table with separate files per load date, compact it and return it.

    The target file size is reduced if the table is too small for one full-size file per core.
    """
    ws = Workspace(spark, data_dir)
    table.append_or_create(_repartition_by_day(ws.recorded("stored_artists")), ws.table)
    bytes_per_core = max(
        _MIN_TARGET_BYTES, Folder(spark, ws.table).size_bytes() // ws.cores
    )
    maintenance.compact_table(
        spark, ws.table, min(bytes_per_core, maintenance.TARGET_FILE_BYTES)
    )
    return ws.read()


COMPACT_TABLE_SQL = f"SELECT {STORED_COLUMNS} FROM stored_artists"


def artist_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table keyed by artist and category."""
    ws = Workspace(spark, data_dir)
    maintenance.write_change_history(spark, ws.recorded_path(), ws.path("history"))
    return ws.read("history")


ARTIST_CHANGE_HISTORY_SQL = f"""
WITH observed AS (
    SELECT * FROM stored_artists WHERE artist_link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_link, language_category, ingest_datetime
        ORDER BY {ARTIST_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY artist_link, language_category ORDER BY ingest_datetime)
        - row_number() OVER (PARTITION BY {BUSINESS_COLUMNS} ORDER BY ingest_datetime) AS island
    FROM observed
)
SELECT {BUSINESS_COLUMNS}, min(ingest_datetime) AS valid_from,
    lead(valid_from) OVER (PARTITION BY artist_link, language_category ORDER BY valid_from)
        AS valid_to,
    count(*) AS n_loads
FROM islands GROUP BY {BUSINESS_COLUMNS}, island"""


def verify_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the table and return row counts that reconcile the copy with the source."""
    ws = Workspace(spark, data_dir)
    return maintenance.verify_table_copy(spark, ws.recorded_path(), ws.path("copy"))


VERIFY_TABLE_COPY_SQL = """
SELECT count(*) AS source_rows, count(*) AS copy_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_artists)) AS union_distinct_rows,
    CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM stored_artists"""


def _with_table_and_snapshot(spark: SparkSession, data_dir: str) -> Workspace:
    ws = Workspace(spark, data_dir)
    ws.start_table("snapshot_artists", maintenance.snapshot_path(ws.start_table()))
    return ws


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Repartition by UTC load date, splitting large days across several partitions.

    ``df`` must be a file scan, because the split uses ``_metadata.row_index``.
    """
    epoch_day = F.floor(F.unix_seconds(LOAD_TIME_COLUMN) / 86_400)
    rows_per_day = dict(df.groupBy(epoch_day).count().collect())
    if not rows_per_day:
        return df
    partition_counts = [
        math.ceil(count / _ROWS_PER_DAILY_FILE) for count in rows_per_day.values()
    ]
    day_index = F.array_position(F.lit(list(rows_per_day)), epoch_day).cast("int")
    first_partition = F.element_at(F.lit([0, *accumulate(partition_counts)]), day_index)
    offset = F.pmod(
        "_metadata.row_index", F.element_at(F.lit(partition_counts), day_index)
    )
    assigned_df = df.withColumn("_partition", (first_partition + offset).cast("int"))
    return assigned_df.repartitionById(sum(partition_counts), "_partition").drop(
        "_partition"
    )
