"""Resolve object store notifications, and job arguments built from them, to object references.

A delivery is a row with a JSON ``body``; its other columns are passed through. Malformed bodies
never cause these operators to fail, and those that do not aggregate also support streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once
from quayside.functions.json_text import parse_object
from quayside.functions.objects import (
    DEFAULT_STORE,
    decoded_key,
    event_instant,
    is_creation,
    is_delete_event,
    object_uri,
)
from quayside.operators.columns import columns_except, tag_category
from quayside.schemas import (
    BUCKET_DESCRIPTOR_SCHEMA,
    CATEGORY_COLUMN,
    NOTIFICATION_SCHEMA,
    OBJECT_ID_COLUMNS,
    OBJECT_DESCRIPTOR_SCHEMA,
)

# Maps each flattened column to its nested field path in the record.
_FIELD_PATHS = {
    "event_time": "eventTime",
    "event_name": "eventName",
    "bucket_name": "s3.bucket.name",
    "bucket_owner": "s3.bucket.ownerIdentity.principalId",
    "bucket_arn": "s3.bucket.arn",
    "object_key": "s3.object.key",
    "size_bytes": "s3.object.size",
    "etag": "s3.object.eTag",
    "sequencer": "s3.object.sequencer",
    "bucket": "s3.bucket",
    "object": "s3.object",
}


def summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Replace each body with its ``status``, record count and create event count."""
    parsed_body = F.col("body")
    n_records = F.zeroifnull(F.array_size(parsed_body["Records"]))
    create_events = F.filter(parsed_body["Records"]["eventName"], is_creation)
    status = F.when(parsed_body.isNull(), "unreadable").when(
        n_records == 0, "no_records"
    )
    return deliveries.withColumn("body", evaluate_once(_parse_body())).select(
        *columns_except(deliveries, "body"),
        status.otherwise("ok").alias("status"),
        n_records.alias("n_records"),
        F.zeroifnull(F.array_size(create_events)).alias("n_created"),
    )


def flatten_notifications(
    deliveries: DataFrame, first_only: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Flatten each delivery to one row per record, or just its first record with ``first_only``.

    ``bucket`` and ``object`` hold the full descriptors. Keys stay URL-encoded. With ``keep_empty``,
    a delivery without records yields one row of nulls instead of being dropped.
    """
    records = _parse_body()["Records"]
    if first_only:
        records = F.slice(records, 1, 1)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return deliveries.select(
        "*", explode(records).alias("record_index", "record")
    ).selectExpr(
        "* EXCEPT (body, record)",
        *(
            f"record.{field_path} AS {name}"
            for name, field_path in _FIELD_PATHS.items()
        ),
    )


def get_create_events(deliveries: DataFrame) -> DataFrame:
    """Return the create events that have both a bucket name and an object key."""
    records_df = flatten_notifications(deliveries)
    return records_df.filter(is_creation(F.col("event_name"))).dropna(
        subset=OBJECT_ID_COLUMNS
    )


def decode_object_keys(records: DataFrame, decode_keys: bool = True) -> DataFrame:
    """URL-decode object keys if ``decode_keys`` is set.

    Object stores URL-encode the keys in notifications, so objects whose keys contain spaces or
    accented characters cannot be found without decoding.
    """
    if not decode_keys:
        return records
    return records.withColumn("object_key", decoded_key(F.col("object_key")))


def get_latest_deletes(deliveries: DataFrame) -> DataFrame:
    """Return the decoded key and latest ``removed_at`` of every object that was ever deleted."""
    return (
        decode_object_keys(flatten_notifications(deliveries))
        .filter(is_delete_event(F.col("event_name")))
        .groupBy(*OBJECT_ID_COLUMNS)
        .agg(F.max(event_instant(F.col("event_time"))).alias("removed_at"))
        .dropna()
    )


def load_manifest(deliveries: DataFrame, store: str = DEFAULT_STORE) -> DataFrame:
    """Return one row per created object, with its URI, category and notification record count."""
    objects_df = (
        get_create_events(deliveries)
        .groupBy(*OBJECT_ID_COLUMNS)
        .agg(F.count("*").alias("n_records"))
    )
    return _add_category_and_uri(objects_df, store).select(
        *OBJECT_ID_COLUMNS, "uri", CATEGORY_COLUMN, "n_records"
    )


def notification_delay_report(
    deliveries: DataFrame, late_seconds: int = 3600
) -> DataFrame:
    """Report create event counts, delivery delays and redeliveries per bucket and UTC day.

    Delay is measured from the event time to the first delivery. ``n_repeats`` counts redeliveries,
    each of which would make a non-idempotent handler reload the file.
    """
    events_df = (
        get_create_events(deliveries)
        .withColumn("event_ms", F.unix_millis(event_instant(F.col("event_time"))))
        .filter("event_ms IS NOT NULL")
        .groupBy(*OBJECT_ID_COLUMNS, "sequencer", "event_ms")
        .agg(
            F.expr("count(*) - 1 AS repeats"),
            F.expr("unix_millis(min(received_at)) - event_ms AS delay_ms"),
        )
    )
    event_day = F.expr(
        "date_from_unix_date(int(floor(event_ms / 86400000))) AS event_day"
    )
    return events_df.groupBy("bucket_name", event_day).agg(
        F.count("*").alias("n_events"),
        F.sum("repeats").alias("n_repeats"),
        F.count_if(F.col("delay_ms") > late_seconds * 1000).alias("n_late"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def encode_descriptors(records: DataFrame) -> DataFrame:
    """Replace ``bucket`` and ``object`` with the two JSON arguments for a load job."""
    json_options = {"ignoreNullFields": "true"}
    return records.withColumns(
        {
            "new_bucket_name": F.to_json("bucket", json_options),
            "new_object_key": F.to_json("object", json_options),
        }
    ).drop("bucket", "object")


def dispatch_notifications(deliveries: DataFrame) -> DataFrame:
    """Build the job arguments for each delivery whose first record has both descriptors."""
    records_df = flatten_notifications(deliveries, first_only=True)
    return encode_descriptors(records_df.dropna(subset=["bucket", "object"])).select(
        *columns_except(deliveries, "body"),
        *OBJECT_ID_COLUMNS,
        "new_bucket_name",
        "new_object_key",
    )


def decode_descriptors(job_runs: DataFrame, store: str = DEFAULT_STORE) -> DataFrame:
    """Replace the two JSON arguments with the object's bucket, key, category and ``uri``.

    Missing or invalid values become null.
    """
    parsed_df = job_runs.withColumns(
        {
            "bucket_name": parse_object(
                F.col("new_bucket_name"), BUCKET_DESCRIPTOR_SCHEMA
            )["name"],
            "object_key": parse_object(
                F.col("new_object_key"), OBJECT_DESCRIPTOR_SCHEMA
            )["key"],
        }
    )
    return _add_category_and_uri(
        parsed_df.drop("new_bucket_name", "new_object_key"), store
    )


def _parse_body() -> Column:
    return parse_object(F.col("body"), NOTIFICATION_SCHEMA)


def _add_category_and_uri(objects: DataFrame, store: str) -> DataFrame:
    return tag_category(objects).withColumn(
        "uri", object_uri(*map(F.col, OBJECT_ID_COLUMNS), store)
    )
