"""File system access for writing, copying and renaming files on Spark executors.

Spark's file sources hold every path in driver memory, and they skip empty files and names that
start with an underscore. This module represents paths as DataFrame rows, so they scale to any
number and can be selected by joins. ``listing`` and ``contents`` find and read files the same way.
"""

import posixpath
import re
import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Pickle this module's task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Suffix for files that are still being written, following Hadoop's convention.
TEMP_FILE_SUFFIX = "._COPYING_"

# Maps Hadoop S3A config keys (without the ``fs.s3a.`` prefix) to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class FileSystemCache:
    """Per-task cache with one connection per file system or bucket."""

    def __init__(self, s3_settings: Mapping[str, str]) -> None:
        self._s3_settings = s3_settings
        self._open: dict[str, tuple[fs.FileSystem, str]] = {}

    @classmethod
    def map(
        cls,
        df: DataFrame,
        partition_fn: Callable[..., Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Run ``partition_fn(batches, stores)`` on each partition with the session's S3 settings."""
        stores = cls(_s3_settings(df.sparkSession))
        return df.mapInArrow(partial(partition_fn, stores=stores), schema)

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", uri
        ).groups("")
        store_uri = f"{scheme}://{authority}/"
        if store_uri not in self._open:
            is_s3 = scheme in ("s3", "s3a", "s3n")
            self._open[store_uri] = (
                self._s3(authority) if is_s3 else fs.FileSystem.from_uri(store_uri)
            )
        file_system, root = self._open[store_uri]
        return file_system, root.rstrip("/") + path

    def _s3(self, bucket: str) -> tuple[fs.FileSystem, str]:
        def get_setting(name: str) -> str | None:
            return self._s3_settings.get(
                f"bucket.{bucket}.{name}", self._s3_settings.get(name)
            )

        options = {
            option: get_setting(name)
            for name, option in _S3_OPTIONS.items()
            if get_setting(name)
        }
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = fs.resolve_s3_region(bucket)
        scheme = "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        return fs.S3FileSystem(scheme=scheme, **options), bucket


def write_files(files: DataFrame) -> None:
    """Write each row's ``content`` to its ``path``.

    Each file is written to a temporary path and then renamed, so watchers never see partial files
    and task retries are safe.
    """
    _run_on_executors(
        files.selectExpr("path", "binary(content) AS content"), _write_batch
    )


def copy_files(
    spark: SparkSession, source: str, target: str, names: Collection[str]
) -> None:
    """Copy the named files between folders. Each copy becomes visible only once it is complete."""
    _run_on_executors(
        create_string_df(spark, name=names),
        partial(_copy_batch, source=source, target=target),
    )


def move_files(
    spark: SparkSession,
    folder: str,
    renames: Mapping[str, str],
    missing_ok: bool = False,
) -> None:
    """Move many files in parallel, as a distributed version of ``Folder.move``."""
    renames_df = create_string_df(spark, source=renames.keys(), target=renames.values())
    _run_on_executors(
        renames_df, partial(_move_batch, folder=folder, missing_ok=missing_ok)
    )


def create_string_df(spark: SparkSession, **columns: Iterable[str]) -> DataFrame:
    """Create a DataFrame of driver-side strings that Spark can read without starting a job."""
    arrays = {
        name: pa.array(list(values), pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def _s3_settings(spark: SparkSession) -> dict[str, str]:
    settings = (
        spark._jsparkSession.sessionState()
        .newHadoopConf()
        .getPropsWithPrefix("fs.s3a.")
    )
    # Stringifying the key set takes one Py4J call, whereas iterating takes several per key.
    keys = settings.keySet().toString().strip("[]").split(", ")
    supported_suffixes = (*_S3_OPTIONS, "connection.ssl.enabled")
    return {key: settings[key] for key in keys if key.endswith(supported_suffixes)}


def _run_on_executors(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch, FileSystemCache], None]
) -> None:
    def process_partition(batches: Batches, stores: FileSystemCache) -> Batches:
        for batch in batches:
            batch_fn(batch, stores)
        return iter(())

    FileSystemCache.map(df, process_partition, df.schema).write.format("noop").mode(
        "append"
    ).save()


def _make_temp_path(folder: str) -> str:
    return f"{folder}/.{uuid4().hex}{TEMP_FILE_SUFFIX}"


def _write_batch(batch: pa.RecordBatch, stores: FileSystemCache) -> None:
    created_folders = set()
    for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
        file_system, path = stores.locate(uri)
        folder = posixpath.dirname(path)
        if folder not in created_folders:
            file_system.create_dir(folder)
            created_folders.add(folder)
        temp_path = _make_temp_path(folder)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content.as_buffer())
        file_system.move(temp_path, path)


def _copy_batch(
    batch: pa.RecordBatch, stores: FileSystemCache, source: str, target: str
) -> None:
    (source_fs, source_folder), (target_fs, target_folder) = map(
        stores.locate, (source, target)
    )
    for name in batch["name"].to_pylist():
        temp_path = _make_temp_path(target_folder)
        fs.copy_files(
            f"{source_folder}/{name}",
            temp_path,
            source_filesystem=source_fs,
            destination_filesystem=target_fs,
        )
        target_fs.move(temp_path, f"{target_folder}/{name}")


def _move_batch(
    batch: pa.RecordBatch, stores: FileSystemCache, folder: str, missing_ok: bool
) -> None:
    file_system, root = stores.locate(folder)
    sources = batch["source"].to_pylist()
    targets = batch["target"].to_pylist()
    for parent in set(map(posixpath.dirname, targets)):
        file_system.create_dir(f"{root}/{parent}")
    for source, target in zip(sources, targets):
        paths = [f"{root}/{source}", f"{root}/{target}"]
        try:
            file_system.move(*paths)
        except OSError:
            source_exists, target_exists = (
                info.is_file for info in file_system.get_file_info(paths)
            )
            if not target_exists and (source_exists or not missing_ok):
                raise
