"""Resolve requests to uploads, and detect unannounced or duplicate uploads.

An upload is a row with ``bucket_name``, ``object_key``, ``landed_at`` and a unique ``file_id``.
Uploads are ordered by landing time, with ties broken by id. Names are matched exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import digest
from quayside.functions.objects import key_category
from quayside.operators.columns import columns_except
from quayside.operators.copies import greatest_per_key, find_duplicates
from quayside.operators.notifications import get_create_events, decode_descriptors
from quayside.operators.ordering import running_max, running_sum
from quayside.operators.setops import count_copies
from quayside.schemas import OBJECT_ID_COLUMNS, UPLOAD_ID_COLUMNS
from quayside.scratch import materialize

_RECENCY_COLUMNS = ("landed_at", "file_id")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each object."""
    return greatest_per_key(uploads, OBJECT_ID_COLUMNS, _RECENCY_COLUMNS)


def resolve_uploads(
    requests: DataFrame, uploads: DataFrame, time_column: str
) -> DataFrame:
    """Join each request to its object's latest upload as of the request's ``time_column``.

    ``status`` is 'loaded' if there is a match, 'bad_arguments' if the request lacks a bucket or key,
    and otherwise 'not_found'.

    This is an as-of join. Joining requests directly to uploads would be quadratic for a hot key,
    so both are unioned into one timeline and the latest upload is forward-filled.
    Both inputs are read twice; the result is materialized.
    """
    request_columns = columns_except(requests, *OBJECT_ID_COLUMNS)
    upload_columns = [*_RECENCY_COLUMNS, *columns_except(uploads, *UPLOAD_ID_COLUMNS)]
    # On equal timestamps, uploads sort first, and requests may span several range partitions.
    timeline = uploads.select(
        *OBJECT_ID_COLUMNS,
        F.col("landed_at").alias("instant"),
        F.lit(-1).alias("turn"),
        F.struct(*upload_columns).alias("upload"),
    ).unionByName(
        requests.select(
            *OBJECT_ID_COLUMNS,
            F.col(time_column).alias("instant"),
            F.shiftrightunsigned(F.hash(*request_columns), 1).alias("turn"),
            F.struct(*request_columns).alias("request"),
        ),
        allowMissingColumns=True,
    )
    filled = running_max(
        timeline,
        {"upload": F.col("upload")},
        ["instant", "turn"],
        per=OBJECT_ID_COLUMNS,
    )
    return _with_status(
        filled.filter("turn >= 0").select(*OBJECT_ID_COLUMNS, "request.*", "upload.*")
    )


def resolve_latest(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Like ``resolve_uploads``, but join each request to the latest upload regardless of time.

    The result is not materialized. The latest uploads are, so that Spark can split the skewed
    partition of a hot key.
    """
    latest = materialize(get_latest_uploads(uploads), "latest")
    return _with_status(requests.join(latest, list(OBJECT_ID_COLUMNS), "left"))


def get_run_requests(runs: DataFrame) -> DataFrame:
    """Return the object requested by each run. Retries repeat a run's row and are deduplicated."""
    return (
        decode_descriptors(runs)
        .select("run_id", "started_at", *OBJECT_ID_COLUMNS)
        .distinct()
    )


def job_run_report(runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Report each run's outcome and the table's cumulative row count, starting from no table.

    ``uploads`` must include a ``data_lines`` count.
    """
    line_counts = materialize(
        uploads.select(*UPLOAD_ID_COLUMNS, "data_lines"), "uploads"
    )
    outcomes = resolve_uploads(
        get_run_requests(runs), line_counts, "started_at"
    ).select(
        "run_id",
        "started_at",
        "status",
        "file_id",
        F.zeroifnull("data_lines").alias("rows_added"),
    )
    is_loaded = F.col("status") == "loaded"
    totals = {"table_rows": F.col("rows_added"), "loads": is_loaded.cast("int")}
    return running_sum(outcomes, totals, ["started_at", "run_id"]).select(
        *columns_except(outcomes, "started_at"),
        "table_rows",
        (is_loaded & (F.col("loads") == 1)).alias("first_load"),
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads that duplicate earlier ``content``, each with the first upload of that content."""
    digests = uploads.select(
        *UPLOAD_ID_COLUMNS, digest(F.col("content")).alias("content")
    )
    key = F.col("object_key")
    first_key = F.col("original.object_key")
    same_bucket = F.col("bucket_name") == F.col("original.bucket_name")
    return find_duplicates(digests, "content", _RECENCY_COLUMNS).select(
        "file_id",
        *OBJECT_ID_COLUMNS,
        F.col("original.file_id").alias("first_file_id"),
        first_key.alias("first_object_key"),
        (same_bucket & (key == first_key)).alias("same_object"),
        (key_category(key) == key_category(first_key)).alias("same_category"),
    )


def reconcile_landing(uploads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each object's uploads and create events; label it 'matched', 'unannounced' or 'missing'."""
    counts = count_copies(
        uploads.select(*OBJECT_ID_COLUMNS),
        get_create_events(deliveries).select(*OBJECT_ID_COLUMNS),
    )
    n_uploads = F.col("left_copies")
    n_announcements = F.col("right_copies")
    status = F.when(n_announcements == 0, "unannounced").when(n_uploads == 0, "missing")
    return counts.select(
        *OBJECT_ID_COLUMNS,
        n_uploads.alias("n_uploads"),
        n_announcements.alias("n_announcements"),
        status.otherwise("matched").alias("status"),
    )


def _with_status(resolved: DataFrame) -> DataFrame:
    """Add each request's ``status``, based on its arguments and whether it matched a ``file_id``."""
    missing_object_id = F.isnull("bucket_name") | F.isnull("object_key")
    status = F.when(missing_object_id, "bad_arguments").when(
        F.isnull("file_id"), "not_found"
    )
    return resolved.withColumn("status", status.otherwise("loaded"))
