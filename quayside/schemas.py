"""Schemas for the files, tables and messages that the library handles."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Reserved column names: the exporter's unnamed row index, and the two columns
# that a load adds to every row.
INDEX_COLUMN = "_c0"
CATEGORY_COLUMN = "language_category"
LOAD_TIME_COLUMN = "ingest_datetime"

# Rows with the same load time and category belong to the same load.
LOAD_ID_COLUMNS = (LOAD_TIME_COLUMN, CATEGORY_COLUMN)

# An object is identified by its bucket and key, and can be uploaded multiple times.
OBJECT_ID_COLUMNS = ("bucket_name", "object_key")
UPLOAD_ID_COLUMNS = (*OBJECT_ID_COLUMNS, "landed_at", "file_id")

# The fields of an artist CSV, in file order.
ARTIST_CSV_SCHEMA = build_schema(
    _c0=INT,
    artist_name=TEXT,
    popularity=INT,
    followers=INT,
    artist_link=TEXT,
    genres=TEXT,
    top_track=TEXT,
    top_track_album=TEXT,
    top_track_popularity=INT,
    top_track_release_date=TEXT,
    top_track_duration_ms=INT,
    top_track_explicit=BooleanType(),
    top_track_album_link=TEXT,
    top_track_link=TEXT,
)
ARTIST_KEY = "artist_link"

# The target table: the CSV fields without the row index, plus the category and load time.
ARTIST_TABLE_SCHEMA = (
    ARTIST_CSV_SCHEMA[1:].add(CATEGORY_COLUMN, TEXT).add(LOAD_TIME_COLUMN, TIME)
)

# One row per upload, with the entire file in `content`.
UPLOAD_SCHEMA = build_schema(
    file_id=LONG, bucket_name=TEXT, object_key=TEXT, landed_at=TIME, content=TEXT
)

# A manually triggered load. Despite their names, both arguments hold JSON-encoded descriptors.
JOB_RUN_SCHEMA = build_schema(
    run_id=LONG, started_at=TIME, new_bucket_name=TEXT, new_object_key=TEXT
)

# A raw queue message; its body is a JSON-encoded notification (see NOTIFICATION_SCHEMA).
DELIVERY_SCHEMA = build_schema(delivery_id=LONG, received_at=TIME, body=TEXT)

# The nested structs of an object store event notification.
BUCKET_DESCRIPTOR_SCHEMA = build_schema(
    name=TEXT, ownerIdentity=build_schema(principalId=TEXT), arn=TEXT
)
OBJECT_DESCRIPTOR_SCHEMA = build_schema(key=TEXT, size=LONG, eTag=TEXT, sequencer=TEXT)
EVENT_RECORD_SCHEMA = build_schema(
    eventVersion=TEXT,
    eventSource=TEXT,
    awsRegion=TEXT,
    eventTime=TEXT,
    eventName=TEXT,
    userIdentity=build_schema(principalId=TEXT),
    requestParameters=build_schema(sourceIPAddress=TEXT),
    responseElements=build_schema(**{"x-amz-request-id": TEXT, "x-amz-id-2": TEXT}),
    s3=build_schema(
        s3SchemaVersion=TEXT,
        configurationId=TEXT,
        bucket=BUCKET_DESCRIPTOR_SCHEMA,
        object=OBJECT_DESCRIPTOR_SCHEMA,
    ),
)
NOTIFICATION_SCHEMA = build_schema(Records=ArrayType(EVENT_RECORD_SCHEMA))
