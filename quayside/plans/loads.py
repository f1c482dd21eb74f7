"""Batch loads of an entire landing area."""

import logging
from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.csv_text import Quoting
from quayside.operators.columns import LoadTime, stamp_ingest_time
from quayside.plans.batch import (
    UPLOAD_LEDGER,
    parse_with_load_time,
    build_upload_ledger_entries,
)
from quayside.plans.maintenance import snapshot_table
from quayside.plans.previews import find_new_rows
from quayside.schemas import ARTIST_CSV_SCHEMA
from quayside.scratch import materialize, scratch_scope
from quayside.sources.csv_files import CsvFiles
from quayside.sources.landing import Landing
from quayside.sources.table import (
    Ledgers,
    LoadResult,
    append_or_create,
    count_rows,
    filter_not_in_ledger,
    table_exists,
)

log = logging.getLogger(__name__)


@scratch_scope()
def ingest_files(
    landing: Landing,
    table: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    quoting: Quoting = Quoting.BACKSLASH,
    at: LoadTime = None,
    load_id: str | None = None,
    take_snapshot: bool = False,
) -> LoadResult:
    """Append every row of every upload to a table, without shuffling the rows.

    Rows are not deduplicated, but retries with the same ``load_id`` are idempotent. With
    ``take_snapshot``, the table's state before the load is saved as a read-only sibling table.
    """
    uploads = landing.uploads()
    batch = parse_with_load_time(CsvFiles.fetch(uploads), at, layout, quoting)
    return load_batch(
        batch,
        table,
        build_upload_ledger_entries(uploads),
        load_id=load_id,
        take_snapshot=take_snapshot,
    )


def load_batch(
    batch: DataFrame,
    table: str,
    ledgers: Ledgers | None = None,
    *,
    load_id: str | None = None,
    take_snapshot: bool = False,
) -> LoadResult:
    """Optionally snapshot a table, append a batch to it, and report the resulting row count.

    The snapshot is unchanged if the batch is rejected, fails or reuses a ``load_id``.
    """
    spark = batch.sparkSession

    def snapshot_if_requested() -> None:
        if take_snapshot and table_exists(spark, table):
            snapshot_table(spark, table)

    result = append_or_create(batch, table, load_id, ledgers, snapshot_if_requested)
    table_rows = result.rows_added if result.first_load else count_rows(spark, table)
    log.info("%s now holds %d rows", table, table_rows)
    return replace(result, table_rows=table_rows)


@scratch_scope()
def ingest_new_rows(
    landing: Landing,
    table: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: datetime | None = None,
) -> LoadResult:
    """Append business rows missing from the table (``EXCEPT ALL`` semantics). Reruns add nothing."""
    uploads = landing.uploads()
    new_rows = find_new_rows(CsvFiles.fetch(uploads), table, layout)
    return append_or_create(
        stamp_ingest_time(new_rows, at),
        table,
        ledgers=build_upload_ledger_entries(uploads),
    )


@scratch_scope()
def ingest_pending(
    landing: Landing,
    table: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    steps: int = 1,
    stop_after: int | None = None,
) -> list[LoadResult]:
    """Incrementally load unprocessed uploads, using their landing time as the load time.

    Uploads are loaded oldest first, in up to ``steps`` batches of similar size. Each batch commits
    its rows and ledger entries atomically, so every upload is loaded exactly once across restarts.
    ``stop_after`` limits the number of batches, leaving the rest for a later run.
    """
    pending = materialize(
        filter_not_in_ledger(landing.listing(), table, UPLOAD_LEDGER), "pending"
    )
    results = []
    for uploads in islice(_split_chronologically(pending, steps), stop_after):
        batch = parse_with_load_time(
            CsvFiles.fetch(uploads), F.col("landed_at"), layout
        )
        results.append(
            append_or_create(batch, table, ledgers=build_upload_ledger_entries(uploads))
        )
    return results


def _split_chronologically(uploads: DataFrame, steps: int) -> Iterator[DataFrame]:
    """Split all uploads into consecutive landing time ranges. Empty input yields nothing."""
    landed_micros = F.unix_micros("landed_at")
    quantiles = [step / steps for step in range(1, steps + 1)]
    bounds, max_micros = uploads.agg(
        F.percentile_approx(landed_micros, quantiles), F.max(landed_micros)
    ).first()
    if max_micros is None:
        return
    remaining = uploads
    for upper_bound in sorted({*bounds[:-1], max_micros}):
        yield remaining.filter(landed_micros <= upper_bound)
        remaining = uploads.filter(landed_micros > upper_bound)
