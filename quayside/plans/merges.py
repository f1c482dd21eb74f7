"""Loads that replace existing rows instead of only appending.

Each job atomically rewrites only the table files that contain a row to be replaced.
Existing rows are joined to materialized keys, which lets Spark broadcast the keys if they are small
enough and otherwise split a skewed join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.columns import (
    LoadTime,
    align_columns,
    filter_equals,
    tag_category,
)
from quayside.operators.copies import greatest_per_key
from quayside.operators.notifications import get_latest_deletes
from quayside.operators.setops import prune_by_batch_values
from quayside.operators.uploads import get_latest_uploads
from quayside.plans.batch import (
    UPLOAD_LEDGER,
    parse_with_load_time,
    build_upload_ledger_entries,
)
from quayside.schemas import (
    ARTIST_CSV_SCHEMA,
    ARTIST_KEY,
    CATEGORY_COLUMN,
    LOAD_TIME_COLUMN,
    OBJECT_ID_COLUMNS,
)
from quayside.scratch import materialize, scratch_scope
from quayside.sources.csv_files import CsvFiles
from quayside.sources.landing import Landing
from quayside.sources.table import (
    Ledgers,
    RewriteResult,
    delete_matching,
    merge_batch,
    filter_not_in_ledger,
    read_ledger,
    read_table,
    table_exists,
)

CURRENT_ARTIST_KEY = (CATEGORY_COLUMN, ARTIST_KEY)


@scratch_scope()
def reload_category(
    landing: Landing,
    table: str,
    category: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: LoadTime = None,
) -> RewriteResult:
    """Replace a category's rows with those from the latest upload of each of its objects.

    Uploads of other categories are not opened.
    """
    category_uploads = materialize(
        filter_equals(tag_category(landing.listing()), CATEGORY_COLUMN, category), "own"
    )
    is_other_category = ~F.col(CATEGORY_COLUMN).eqNullSafe(category)
    return merge_batch(
        parse_with_load_time(
            CsvFiles.fetch(
                materialize(get_latest_uploads(category_uploads), "current")
            ),
            at,
            layout,
        ),
        table,
        affected=lambda existing: filter_equals(existing, CATEGORY_COLUMN, category),
        combine=lambda existing, batch: existing.filter(is_other_category).union(batch),
        ledgers=build_upload_ledger_entries(category_uploads),
    )


@scratch_scope()
def ingest_replace_reuploads(
    landing: Landing, table: str, *, layout: StructType = ARTIST_CSV_SCHEMA
) -> RewriteResult:
    """Sync a table to exactly the rows of each object's latest upload, with its bucket and key.

    Only uploads newer than the one already loaded for their object are opened. The ledger records
    that upload even if it was empty, so a late-arriving older upload has no effect.
    """
    candidates = filter_not_in_ledger(landing.listing(), table, UPLOAD_LEDGER)
    loaded_uploads = read_ledger(landing.spark, table, UPLOAD_LEDGER)
    if loaded_uploads is not None:
        candidates = candidates.unionByName(loaded_uploads, allowMissingColumns=True)
    new_uploads = materialize(
        get_latest_uploads(candidates).filter("path IS NOT NULL"), "newer"
    )
    object_ids = new_uploads.select(*OBJECT_ID_COLUMNS)
    join_keys = list(OBJECT_ID_COLUMNS)
    return merge_batch(
        parse_with_load_time(
            CsvFiles.fetch(new_uploads),
            F.col("landed_at"),
            layout,
            keep=OBJECT_ID_COLUMNS,
        ),
        table,
        affected=lambda existing: existing.join(object_ids, join_keys, "left_semi"),
        combine=lambda existing, batch: batch.unionByName(
            existing.join(object_ids, join_keys, "left_anti")
        ),
        ledgers=build_upload_ledger_entries(new_uploads),
    )


@scratch_scope()
def apply_removals(deliveries: DataFrame, table: str) -> RewriteResult:
    """Apply object delete events to a table written by ``ingest_replace_reuploads``.

    An upload's rows are deleted if its object has a delete event at or after the upload time.
    """
    deletes = get_latest_deletes(deliveries).toDF("_bucket", "_key", "_removed_at")
    is_deleted = F.expr(
        f"bucket_name = _bucket AND object_key = _key AND {LOAD_TIME_COLUMN} <= _removed_at"
    )
    return delete_matching(table, materialize(deletes, "removals"), is_deleted)


@scratch_scope()
def upsert_rows(
    rows: DataFrame,
    table: str,
    key: Sequence[str] = CURRENT_ARTIST_KEY,
    ledgers: Ledgers | None = None,
) -> RewriteResult:
    """Upsert rows into a table, keeping the row with the latest load time for each key.

    Rows with a null in any key column are dropped. The result is independent of merge order.

    Files are range-partitioned by key, and the incoming values of the first key column are pushed
    down to the table scans. A file is rewritten only if a new row supersedes one of its rows.
    """
    spark, key = rows.sparkSession, list(key)

    def get_latest_rows(df: DataFrame) -> DataFrame:
        return greatest_per_key(df, key, [LOAD_TIME_COLUMN])

    def find_matching_rows(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return prune_by_batch_values(existing, batch, key[0]).join(
            batch.select(key), key, "left_semi"
        )

    def apply_updates(existing: DataFrame, batch: DataFrame) -> DataFrame:
        merged = batch.unionByName(existing.join(batch.select(key), key, "left_anti"))
        return merged.sort(key)

    updates = materialize(get_latest_rows(rows.dropna(subset=key)), "updates")
    if table_exists(spark, table):
        target = read_table(spark, table)
        # As the last column, _stored only breaks ties between identical rows, keeping the existing one.
        candidates = align_columns(updates, target.schema).withColumn(
            "_stored", F.lit(False)
        )
        candidates = candidates.unionByName(
            find_matching_rows(target, updates).withColumn("_stored", F.lit(True))
        )
        updates = materialize(
            get_latest_rows(candidates).filter("NOT _stored").drop("_stored"), "winners"
        )
    return merge_batch(
        updates,
        table,
        lambda existing: find_matching_rows(existing, updates),
        apply_updates,
        ledgers,
    )


@scratch_scope()
def upsert_files(
    landing: Landing,
    table: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    key: Sequence[str] = CURRENT_ARTIST_KEY,
) -> RewriteResult:
    """Upsert all uploads into a current-state table, using their landing time as the load time."""
    uploads = landing.uploads()
    rows = parse_with_load_time(CsvFiles.fetch(uploads), F.col("landed_at"), layout)
    return upsert_rows(rows, table, key, build_upload_ledger_entries(uploads))
