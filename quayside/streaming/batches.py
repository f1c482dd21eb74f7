"""Helpers to start a streaming query and apply a batch job to each micro-batch exactly once."""

import re
from collections.abc import Callable
from datetime import datetime
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayside.folder import Folder, escape_glob
from quayside.scratch import scratch_scope
from quayside.sources.table import LoadResult

_BATCH_COLUMN = "micro_batch"
_LOADED = "_loaded"


def start(
    writer: DataStreamWriter, checkpoint: str, every: float | None
) -> StreamingQuery:
    """Start a query with a trigger interval of ``every`` seconds, or ``availableNow`` if None."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{int(every * 1000)} milliseconds").start()


def load_micro_batches(
    stream_df: DataFrame,
    checkpoint: str,
    load_batch: Callable[[DataFrame, str], LoadResult],
    every: float | None = None,
) -> int:
    """Call ``load_batch(batch_df, load_id)`` until the stream ends; return the total rows added.

    Spark's file sink first commits each micro-batch to a journal partition. The journal stays small
    because ``stream_df`` holds file references rather than file contents. Loaded partitions are
    archived, so each trigger lists only pending ones, however long the stream has run. ``load_batch``
    must be idempotent, as it may be called again with the same id after a restart. Unlike
    ``foreachBatch``, this opens no port for callbacks from the JVM into Python.
    """
    journal = Folder(stream_df.sparkSession, f"{checkpoint}/journal")
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    with_batch_id_df = stream_df.withColumn(
        _BATCH_COLUMN, F.unix_millis(F.current_timestamp())
    )
    writer = (
        with_batch_id_df.writeStream.format("parquet")
        .partitionBy(_BATCH_COLUMN)
        .option("path", journal.uri)
    )
    query = start(writer, f"{checkpoint}/progress", every)

    def load_pending_batches(last_commit_ms: float) -> int:
        rows_added = 0
        for partition in journal.names():
            if (
                batch_id := int(partition.removeprefix(f"{_BATCH_COLUMN}="))
            ) < last_commit_ms:
                with scratch_scope():
                    batch_df = _read_committed(journal, partition, stream_df.schema)
                    rows_added += load_batch(
                        batch_df, f"{query.id}-{batch_id}"
                    ).rows_added
                journal.move({partition: f"{_LOADED}/{partition}"})
        return rows_added

    try:
        rows_added = 0
        while every is not None and not query.awaitTermination(every):
            rows_added += load_pending_batches(_get_last_commit_ms(query))
        query.awaitTermination()
        return rows_added + load_pending_batches(
            inf if every is None else _get_last_commit_ms(query)
        )
    finally:
        query.stop()


def _get_last_commit_ms(query: StreamingQuery) -> float:
    """Return the last completed trigger's end in epoch ms. Earlier micro-batches are committed."""
    progress = query.lastProgress
    if progress is None:
        return -inf
    return (
        datetime.fromisoformat(progress.timestamp).timestamp() * 1000
        + progress.batchDuration
    )


def _read_committed(journal: Folder, partition: str, schema: StructType) -> DataFrame:
    """Read a journal partition, using the sink's metadata log only if a task left multiple files."""
    task_ids = [re.search(r"part-(\d+)", file)[1] for file in journal.names(partition)]
    reader = journal.spark.read.schema(schema)
    if len(set(task_ids)) == len(task_ids):
        return reader.parquet(escape_glob(journal.child(partition)))
    # Spark uses the sink's metadata log only if the path is not glob-escaped.
    return reader.parquet(journal.uri).filter(partition).drop(_BATCH_COLUMN)
