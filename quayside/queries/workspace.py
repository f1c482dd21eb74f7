"""An isolated workspace for replaying a recorded dataset."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import cached_property
from threading import Thread
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folder import ManagedFolder
from quayside.operators.uploads import get_latest_uploads
from quayside.schemas import (
    ARTIST_TABLE_SCHEMA,
    DELIVERY_SCHEMA,
    JOB_RUN_SCHEMA,
    OBJECT_ID_COLUMNS,
    UPLOAD_SCHEMA,
)
from quayside.scratch import create_scratch_folder
from quayside.session import apply_defaults
from quayside.sources.csv_files import CsvFiles
from quayside.sources.landing import Buckets, VersionedFolder
from quayside.sources.table import append_or_create, read_table
from quayside.sources.watch import watch_parquet

# Job parameters used by the queries: the load timestamp, the cutoff between runs for jobs that
# restart, and the category for jobs that take one.
LOADED_AT = datetime(2024, 7, 1, tzinfo=UTC)
RESTARTED_AT = datetime(2024, 6, 8, tzinfo=UTC)
CHOSEN_CATEGORY = "velmoran"

# The bucket must be a single path segment, and every segment must fit the file name length limit.
_IS_VALID_FILE_PATH = r"""bucket_name NOT RLIKE r'\A\.{0,2}\z|[/\x00]'
    AND forall(split(bucket_name || '/' || object_key, '/'), step -> octet_length(step) < 256)"""
_KEY_PREFIXES_EXPR = """explode(transform(
    regexp_extract_all(object_key, '/', 0), (_, at) -> substring_index(object_key, '/', at + 1)))"""

INPUT_TABLE_SCHEMAS = {
    "stored_artists": ARTIST_TABLE_SCHEMA,
    "snapshot_artists": ARTIST_TABLE_SCHEMA,
    "landed_files": UPLOAD_SCHEMA,
    "quoted_files": UPLOAD_SCHEMA,
    "sheet_files": UPLOAD_SCHEMA,
    "notifications": DELIVERY_SCHEMA,
    "job_runs": JOB_RUN_SCHEMA,
}


class Workspace:
    """Provides the input tables in ``data_dir`` and per-query folders in shared scratch space.

    Job outputs are retained so the query's result can read them. Replayed inputs are deleted in
    the background when the ``with`` block exits, so cleanup does not delay the result.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.cores = spark.sparkContext.defaultParallelism
        self._data_dir = data_dir
        self._inputs: list[ManagedFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        for folder in self._inputs:
            Thread(target=folder.remove).start()

    def recorded_path(self, name: str = "stored_artists") -> str:
        return f"{self._data_dir}/{name}.parquet"

    def recorded(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            self.recorded_path(name)
        )

    def recorded_files(self, name: str = "landed_files") -> CsvFiles:
        """Return recorded uploads as CSV files that are parsed directly from their table."""
        return CsvFiles.from_rows(self.recorded(name))

    def path(self, name: str) -> str:
        return self._outputs.child(name)

    @property
    def table(self) -> str:
        """The path of the job's target table."""
        return self.path("artists")

    def read(self, name: str = "artists") -> DataFrame:
        return read_table(self.spark, self.path(name))

    def start_table(self, name: str = "stored_artists", path: str | None = None) -> str:
        """Seed the target table, or one at ``path``, from a recorded table and return its path."""
        append_or_create(self.recorded(name), path or self.table)
        return path or self.table

    def landing(self, name: str = "landed_files") -> VersionedFolder:
        """Create a landing folder containing all recorded uploads."""
        landing = VersionedFolder(self.spark, self._input_folder("landing"))
        landing.land(self.recorded(name))
        return landing

    def buckets(self) -> Buckets:
        """Create unversioned buckets with each object's latest upload at ``<bucket>/<key>``.

        Keys that cannot be written as files, such as another key's directory prefix, are skipped.
        """
        uploads = self.recorded("landed_files").filter(_IS_VALID_FILE_PATH)
        bucket_names = [
            name for (name,) in uploads.select("bucket_name").distinct().collect()
        ]
        buckets = Buckets(
            self.spark, f"{self._input_folder('store')}/", bucket_names or ["uploads"]
        )
        for folder in buckets.folders:
            folder.create()
        prefixes = uploads.selectExpr(
            "bucket_name", f"{_KEY_PREFIXES_EXPR} AS object_key"
        ).distinct()
        buckets.put(
            get_latest_uploads(uploads).join(
                prefixes, list(OBJECT_ID_COLUMNS), "left_anti"
            )
        )
        return buckets

    def landing_in_waves(self) -> Iterator[VersionedFolder]:
        """Yield the same landing folder twice: as of ``RESTARTED_AT``, then with all uploads."""
        landing = VersionedFolder(self.spark, self._input_folder("landing"))
        for batch_df in _split_at_restart(self.recorded("landed_files"), "landed_at"):
            landing.land(batch_df)
            yield landing

    def stream_in_waves(self, name: str, arrival_col: str) -> Iterator[DataFrame]:
        """Yield a recorded table as a stream twice: as of ``RESTARTED_AT``, then with all rows."""
        source_dir = self._input_folder("feed")
        for batch_df in _split_at_restart(self.recorded(name), arrival_col):
            batch_df.write.mode("append").parquet(source_dir)
            yield watch_parquet(self.spark, source_dir, batch_df.schema)

    def _input_folder(self, label: str) -> str:
        self._inputs.append(create_scratch_folder(self.spark, label))
        return self._inputs[-1].uri

    @cached_property
    def _outputs(self) -> ManagedFolder:
        return create_scratch_folder(self.spark, "outputs")


def _split_at_restart(df: DataFrame, arrival_col: str) -> list[DataFrame]:
    return [
        df.filter(F.col(arrival_col) < RESTARTED_AT),
        df.filter(F.col(arrival_col) >= RESTARTED_AT),
    ]
