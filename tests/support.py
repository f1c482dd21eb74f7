"""Shared test helpers."""

import json
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.schemas import DELIVERY_SCHEMA, INT, TEXT, UPLOAD_SCHEMA, build_schema
from quayside.session import build_session
from quayside.sources.landing import Buckets, VersionedFolder
from quayside.sources.table import append_or_create, read_table

# Minimal CSV schema for job tests, and the schema of the resulting table.
SONG_CSV_SCHEMA = build_schema(_c0=INT, title=TEXT, plays=INT)
SONG_TABLE_SCHEMA = (
    "title string, plays int, language_category string, ingest_datetime timestamp"
)

# Disable partition coalescing and broadcast joins so small inputs behave like large tables.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


def create_local_session(folder):
    spark = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.log.level": "OFF",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        }
    )
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(folder / "scratch"))
    return spark


@contextmanager
def changed_settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def day(day_of_month, **offset):
    """Return midnight UTC on the given day of June 2024, plus an optional timedelta offset."""
    return datetime(2024, 6, day_of_month, tzinfo=UTC) + timedelta(**offset)


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(schema)
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def create_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(list(rows), schema), schema)


def collect_rows(df, *columns):
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df, *columns):
    return Counter(collect_rows(df, *columns))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def run_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result_df, sql, data_dir):
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert result_df.columns == expected_columns
    actual, expected = (
        Counter(
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        )
        for rows in (collect_rows(result_df), expected_rows)
    )
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def make_songs_csv(*titles):
    """Build CSV text matching ``SONG_CSV_SCHEMA``, with one row per title."""
    return ",title,plays\n" + "".join(
        f"{i},{title},1\n" for i, title in enumerate(titles)
    )


def make_event_record(
    key, event_name="ObjectCreated:Put", bucket="in", time=None, **object_fields
):
    """Build an S3 event notification record. All messages in these tests are synthetic."""
    return {
        "eventTime": (time or day(20)).strftime("%Y-%m-%dT%H:%M:%S.000Z"),
        "eventName": event_name,
        "s3": {"bucket": {"name": bucket}, "object": {"key": key, **object_fields}},
    }


def make_notification_body(*records, indent=None):
    return json.dumps({"Records": records}, indent=indent)


def create_deliveries_df(spark, *bodies, received_at=None):
    rows = [(i, received_at or day(20), body) for i, body in enumerate(bodies)]
    return create_df(spark, rows, DELIVERY_SCHEMA)


class IngestSandbox:
    """Per-test landing areas and tables, in a directory whose name exercises path escaping."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.root = folder / "dock [1]+é"
        self.table = self.path("songs")
        self.landing = VersionedFolder(spark, self.path("landing"))
        self._file_ids = count(1)

    def path(self, name):
        return str(self.root / name)

    def land(self, files, at=None, bucket="in"):
        """Upload ``files``, a mapping of object key to content, to the versioned folder."""
        rows = [
            (next(self._file_ids), bucket, key, at or day(1), files[key])
            for key in files
        ]
        self.landing.land(create_df(self.spark, rows, UPLOAD_SCHEMA))

    def put(self, files, at=None, bucket="in"):
        """Write a key-to-content mapping as plain files and return the bucket as a landing area."""
        for key, content in files.items():
            path = self.root / "store" / bucket / key
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
            os.utime(path, ((at or day(1)).timestamp(),) * 2)
        return Buckets.at(self.spark, self.path(f"store/{bucket}"))

    def store(self, *titles, category="pop", at=None, load_id=None):
        """Append rows to the table to simulate a previous load."""
        rows = [(title, 1, category, at or day(1)) for title in titles]
        single_partition_df = create_df(self.spark, rows, SONG_TABLE_SCHEMA).coalesce(1)
        return append_or_create(single_partition_df, self.table, load_id)

    def read(self, name="songs"):
        return read_table(self.spark, self.path(name))

    def titles(self, name="songs"):
        return sorted(title for (title,) in collect_rows(self.read(name), "title"))

    def files(self, name="songs"):
        return {path.name for path in (self.root / name).glob("*.parquet")}
