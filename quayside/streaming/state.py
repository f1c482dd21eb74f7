"""Stateful streaming aggregations over the landing area.

Each micro-batch is partially aggregated before the shuffle and updates only the keys it contains.
Results are kept in Spark's state store, which any batch job can read in parallel at any time.
There is no watermark, since late data must always be counted.

Avoid spaces and other characters that need URL encoding in ``checkpoint``: Spark's state store
reader cannot resolve such paths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.objects import is_creation, is_delete_event, sequence_number
from quayside.operators.columns import tag_category
from quayside.operators.notifications import flatten_notifications
from quayside.schemas import CATEGORY_COLUMN, OBJECT_ID_COLUMNS
from quayside.sources.csv_files import CsvFiles
from quayside.streaming.batches import start


def track_category_totals(
    upload_stream: DataFrame, checkpoint: str, every: float | None = None
) -> StreamingQuery:
    """Start a query that counts files and rows per category from a landing area's ``arrivals``."""
    files_df = tag_category(CsvFiles(upload_stream).with_line_count().describe())
    totals_df = files_df.groupBy(CATEGORY_COLUMN).agg(
        F.count("*"), F.sum("data_lines"), F.max("landed_at")
    )
    return _start_stateful_query(totals_df, checkpoint, every)


def read_category_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the totals as of the last completed micro-batch of ``track_category_totals``."""
    return _read_state(spark, checkpoint).select(
        CATEGORY_COLUMN,
        F.col("count").alias("n_files"),
        F.col("sum").alias("n_rows"),
        F.col("max").alias("last_landed_at"),
    )


def track_object_state(
    delivery_stream: DataFrame, checkpoint: str, every: float | None = None
) -> StreamingQuery:
    """Start a query that tracks which objects exist from possibly out-of-order notifications.

    The create or delete event with the highest sequencer determines an object's state. Ties go to
    the last event delivered.
    """
    event_name = F.col("event_name")
    events_df = (
        flatten_notifications(delivery_stream)
        .filter(is_creation(event_name) | is_delete_event(event_name))
        .withColumn("sequence", sequence_number(F.col("sequencer")))
        .dropna(subset=[*OBJECT_ID_COLUMNS, "sequence"])
    )
    sortable_event = F.struct(
        "sequence", "delivery_id", "record_index", event_name, "size_bytes", "etag"
    )
    return _start_stateful_query(
        events_df.groupBy(*OBJECT_ID_COLUMNS).agg(F.max(sortable_event)),
        checkpoint,
        every,
    )


def read_object_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read every object seen by ``track_object_state``, with its latest event by sequencer."""
    latest_event = F.col("max")
    return _read_state(spark, checkpoint).select(
        *OBJECT_ID_COLUMNS,
        latest_event["event_name"].alias("event_name"),
        is_creation(latest_event["event_name"]).alias("is_present"),
        latest_event["size_bytes"].alias("size_bytes"),
        latest_event["etag"].alias("etag"),
    )


def _start_stateful_query(
    aggregated_df: DataFrame, checkpoint: str, every: float | None
) -> StreamingQuery:
    return start(
        aggregated_df.writeStream.outputMode("update").format("noop"), checkpoint, every
    )


def _read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the state store: grouping keys plus one column per aggregate, named after its function."""
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
