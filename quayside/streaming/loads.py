"""Streaming ingestion triggered by file arrivals or event notifications.

The streams append to regular tables, which may contain earlier loads and can be snapshotted or
compacted between runs. Each job returns the number of rows added.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.csv_text import Quoting
from quayside.functions.objects import event_instant
from quayside.operators.columns import stamp_ingest_time
from quayside.operators.notifications import get_create_events, decode_object_keys
from quayside.operators.uploads import resolve_uploads
from quayside.plans.batch import business_rows, build_upload_ledger_entries
from quayside.plans.previews import find_new_rows_per_file
from quayside.plans.triggered import load_resolved
from quayside.schemas import ARTIST_CSV_SCHEMA, OBJECT_ID_COLUMNS
from quayside.sources.csv_files import CsvFiles
from quayside.sources.landing import Landing
from quayside.sources.table import LoadResult, append_or_create
from quayside.streaming.batches import load_micro_batches


def ingest_stream(
    landing: Landing,
    table: str,
    checkpoint: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    quoting: Quoting = Quoting.BACKSLASH,
    every: float | None = None,
    max_files: int | None = None,
) -> int:
    """Append all rows of each new upload, using the processing time as the ingestion timestamp.

    With ``max_files``, a backlog is loaded in chunks of approximately that many files.
    """
    extract_rows = partial(business_rows, layout=layout, quoting=quoting)
    return _load_arrivals(landing, table, checkpoint, extract_rows, every, max_files)


def ingest_new_rows_stream(
    landing: Landing,
    table: str,
    checkpoint: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    every: float | None = None,
    max_files: int | None = None,
) -> int:
    """Append only the row occurrences in each new upload that are not already in the table.

    Rows are compared against the table itself, so the stream is stateless.
    """
    extract_rows = partial(find_new_rows_per_file, table=table, layout=layout)
    return _load_arrivals(landing, table, checkpoint, extract_rows, every, max_files)


def ingest_notified_stream(
    delivery_stream: DataFrame,
    landing: Landing,
    table: str,
    failures: str,
    checkpoint: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    every: float | None = None,
    decode_keys: bool = False,
) -> int:
    """For each distinct create event, load the upload that was current as of the event time.

    Events are deduplicated without a watermark, so duplicates are dropped however late they arrive.
    Events with no matching file are appended to the table at ``failures``.
    """
    events_df = (
        decode_object_keys(get_create_events(delivery_stream), decode_keys)
        .select(
            *OBJECT_ID_COLUMNS,
            "sequencer",
            event_instant(F.col("event_time")).alias("event_time"),
        )
        .filter("event_time IS NOT NULL")
    )

    def load_batch(requests_df: DataFrame, load_id: str) -> LoadResult:
        resolved_df = resolve_uploads(
            requests_df, landing.uploads(requests_df), "event_time"
        )
        event_time = F.col("event_time")
        return load_resolved(
            resolved_df, table, failures, event_time, layout, load_id=load_id
        )

    unique_events_df = _deduplicate_within_partitions(events_df).dropDuplicates()
    return load_micro_batches(unique_events_df, checkpoint, load_batch, every)


def _load_arrivals(
    landing: Landing,
    table: str,
    checkpoint: str,
    extract_rows: Callable[[CsvFiles], DataFrame],
    every: float | None,
    max_files: int | None,
) -> int:
    def load_batch(uploads_df: DataFrame, load_id: str) -> LoadResult:
        (num_chunks,) = (
            uploads_df.coalesce(1)
            .selectExpr("nvl(ceil(count(*) / max(max_files)), 1)")
            .first()
        )
        rows_added = 0
        for chunk_id in range(num_chunks):
            chunk_df = uploads_df.filter(
                f"pmod(xxhash64(path), {num_chunks}) = {chunk_id}"
            )
            rows_df = stamp_ingest_time(extract_rows(CsvFiles.fetch(chunk_df)))
            rows_added += append_or_create(
                rows_df,
                table,
                f"{load_id}-{chunk_id}",
                build_upload_ledger_entries(chunk_df),
            ).rows_added
        return LoadResult(first_load=False, rows_added=rows_added)

    if max_files is not None and max_files < 1:
        raise ValueError("max_files must be at least 1")
    # Persist the limit with each micro-batch so a restart with a new limit resumes the same chunks.
    arrivals_df = landing.arrivals().withColumn(
        "max_files", F.lit(max_files).cast("bigint")
    )
    return load_micro_batches(arrivals_df, checkpoint, load_batch, every)


def _deduplicate_within_partitions(events_df: DataFrame) -> DataFrame:
    """Deduplicate map-side, which streaming ``dropDuplicates`` does not do by itself.

    This avoids skew from shuffling every duplicate of a frequent event to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return events_df.mapInArrow(deduplicate_batches, events_df.schema)
