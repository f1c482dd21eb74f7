"""Landing areas that store uploaded files before ingestion."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folder import Folder
from quayside.functions.objects import object_uri
from quayside.schemas import OBJECT_ID_COLUMNS, UPLOAD_ID_COLUMNS
from quayside.scratch import materialize
from quayside.sources import store
from quayside.sources.csv_files import CsvFiles
from quayside.sources.listing import (
    find_files,
    list_files_under,
    list_files,
    watch_files,
)

INVENTORY_COLUMNS = (*UPLOAD_ID_COLUMNS, "size_bytes", "path")

# Matches a key segment that could allow path traversal (empty, "." or ".."), or a NUL character.
_UNSAFE_KEY_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"


class Landing(ABC):
    """Base class for landing areas, where each file holds one upload of an object.

    An upload is identified by ``bucket_name``, ``object_key``, ``landed_at`` and ``file_id``.
    Subclasses derive these columns from the file's path and modification time.
    """

    # Columns that uniquely identify a file version.
    _VERSION = ("path", "size_bytes", "modified_at")

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        self.spark = spark
        self.folders = [Folder(spark, folder) for folder in folders]

    @abstractmethod
    def _identify(self, files: DataFrame) -> DataFrame:
        """Filter to files that are uploads and add the upload ID columns."""

    def uploads(self, objects: DataFrame | None = None) -> DataFrame:
        """Return an inventory snapshot with each upload's ID columns, ``size_bytes`` and ``path``.

        ``objects`` is an optional pruning hint; uploads of other objects may be omitted.
        """
        return materialize(self.listing(objects), "inventory")

    def listing(self, objects: DataFrame | None = None) -> DataFrame:
        """Return a lazy version of ``uploads`` that is recomputed on every action.

        Spark cannot estimate its size, so do not use it on a join side that could be broadcast.
        """
        self._require_folders()
        return self._identify(self._find(objects)).selectExpr(*INVENTORY_COLUMNS)

    def files(self) -> CsvFiles:
        """Return all uploads, ready for parsing."""
        return CsvFiles.fetch(self.uploads())

    def latest(self, bucket: str, key: str) -> DataFrame | None:
        """Return the inventory row for an object's latest upload, or None if it has no uploads."""
        object_df = store.create_string_df(
            self.spark, bucket_name=[bucket], object_key=[key]
        )
        latest_upload = (
            self.listing(object_df)
            .filter((F.col("bucket_name") == bucket) & (F.col("object_key") == key))
            .orderBy(F.desc("landed_at"), F.desc("file_id"))
            .limit(1)
            .toArrow()
        )
        return self.spark.createDataFrame(latest_upload) if latest_upload else None

    def arrivals(self) -> DataFrame:
        """Return the inventory as a stream. Overwritten objects are emitted again."""
        self._require_folders()
        files = watch_files(
            self.spark, [folder.uri for folder in self.folders], self._VERSION
        )
        return self._identify(files).selectExpr(*INVENTORY_COLUMNS)

    def _find(self, objects: DataFrame | None) -> DataFrame:
        return list_files(self.spark, [folder.uri for folder in self.folders])

    def _require_folders(self) -> None:
        for folder in self.folders:
            if not folder.exists():
                raise FileNotFoundError(f"there is no landing area at {folder.uri}")


class Buckets(Landing):
    """Objects at ``<store_prefix><bucket>/<key>``, with a prefix such as ``s3a://`` or ``/data/``.

    Only the latest upload of an object is retained. For buckets too large to list, pass the store's
    own ``inventory``: rows of ``bucket_name``, ``object_key``, ``size_bytes`` and ``modified_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_prefix: str,
        buckets: Sequence[str],
        inventory: DataFrame | None = None,
    ):
        if (
            not buckets
            or not store_prefix.endswith("/")
            or any("/" in name for name in buckets)
        ):
            raise ValueError(
                "name a store that ends with a slash, and buckets without one"
            )
        self._buckets = sorted(set(buckets))
        super().__init__(
            spark, [f"{store_prefix}{bucket}/" for bucket in self._buckets]
        )
        self._store = self.folders[0].uri.removesuffix(self._buckets[0])
        self._inventory = inventory

    @classmethod
    def at(cls, spark: SparkSession, *paths: str) -> Self:
        """Create a landing area from bucket paths in the same store, such as ``s3a://uploads``."""
        uri_parts = [Folder(spark, f"{path}/").uri.rpartition("/") for path in paths]
        if len({store_prefix for store_prefix, _, _ in uri_parts}) != 1:
            raise ValueError(f"expected buckets of one store, found {paths}")
        return cls(spark, f"{uri_parts[0][0]}/", [bucket for _, _, bucket in uri_parts])

    def put(self, objects: DataFrame) -> None:
        """Write each object's ``content``, skipping unknown buckets and unsafe keys."""
        store.write_files(self._with_path(objects))

    def _identify(self, files: DataFrame) -> DataFrame:
        bucket_and_key = F.split(F.substr("path", F.lit(len(self._store) + 1)), "/", 2)
        return files.withColumns(
            {
                "bucket_name": F.get(bucket_and_key, 0),
                "object_key": F.get(bucket_and_key, 1),
                "landed_at": F.col("modified_at"),
                "file_id": F.xxhash64(bucket_and_key, "modified_at", "size_bytes"),
            }
        )

    def _find(self, objects: DataFrame | None) -> DataFrame:
        """Look up requested objects directly to avoid listing a large bucket for a small load."""
        if objects is None and self._inventory is not None:
            return self._with_path(self._inventory).select(
                "path", "size_bytes", "modified_at"
            )
        if objects is None:
            return super()._find(None)
        return find_files(_distinct_paths(self._with_path(objects), objects.isLocal()))

    def _with_path(self, objects: DataFrame) -> DataFrame:
        """Add ``path``, dropping unknown buckets and unsafe keys since messages are untrusted."""
        is_safe = F.col("bucket_name").isin(self._buckets) & ~F.col("object_key").rlike(
            _UNSAFE_KEY_PATTERN
        )
        path = object_uri(*map(F.col, OBJECT_ID_COLUMNS), self._store)
        return objects.filter(is_safe).withColumn("path", path)


class VersionedFolder(Landing):
    """Landing area with one file per upload: ``<hash>/@<bucket>@<key>@<microseconds>@<id>.csv``.

    Earlier uploads of an object are retained. Buckets and keys are escaped, so any key produces a
    valid file name. The object's hash forms two directory levels: the first distributes a full
    listing across tasks, and the second limits a single-object lookup to one directory.
    """

    _VERSION = ("path",)

    # Names too long for the file system continue in a subdirectory. Escaped text has no commas.
    _CONTINUATION = ",/,"
    _NAME_LENGTH = 200

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, [path])
        self._root = self.folders[0]

    def land(self, uploads: DataFrame) -> None:
        """Write each row's ``content`` to a file named from its upload ID columns.

        This operation is idempotent.
        """
        escaped_name = F.concat_ws(
            "@", *(_escape(F.col(col_name)) for col_name in OBJECT_ID_COLUMNS)
        )
        path = F.format_string(
            "%s/@%s@%s@%s.csv",
            self._object_folder(),
            F.regexp_replace(
                escaped_name, rf"\G.{{{self._NAME_LENGTH}}}", f"$0{self._CONTINUATION}"
            ),
            F.unix_micros("landed_at"),
            "file_id",
        )
        self._root.create()
        store.write_files(uploads.withColumn("path", path))

    def _identify(self, files: DataFrame) -> DataFrame:
        name_expr = f"replace(substring_index(path, '/@', -1), '{self._CONTINUATION}')"
        return (
            files.withColumn(
                "_parts", F.expr(f"split(replace({name_expr}, '~', '%'), '@')")
            )
            .filter("size(_parts) = 4 AND endswith(path, '.csv')")
            .selectExpr(
                "* EXCEPT (_parts)",
                "try_url_decode(get(_parts, 0)) AS bucket_name",
                "try_url_decode(get(_parts, 1)) AS object_key",
                "timestamp_micros(try_cast(get(_parts, 2) AS bigint)) AS landed_at",
                "try_cast(substring_index(get(_parts, 3), '.', 1) AS bigint) AS file_id",
            )
        )

    def _find(self, objects: DataFrame | None) -> DataFrame:
        if objects is None:
            return list_files(
                self.spark, list(map(self._root.child, self._root.names()))
            )
        folders = objects.select(self._object_folder().alias("path"))
        return list_files_under(_distinct_paths(folders, objects.isLocal()))

    def _object_folder(self) -> Column:
        hash_path_expr = (
            "overlay(lpad(hex(xxhash64(bucket_name, object_key)), 16, '0'), '/', 3, 0)"
        )
        return F.concat(F.lit(self._root.child("")), F.expr(hash_path_expr))


def _distinct_paths(df: DataFrame, is_small: bool) -> DataFrame:
    paths = df.select("path")
    if is_small:
        return paths.coalesce(1).distinct()
    return paths.distinct().repartition(df.sparkSession.sparkContext.defaultParallelism)


def _escape(text: Column) -> Column:
    """URL-encode text with ``~`` in place of ``%``, so it is safe in paths and glob patterns."""
    return F.translate(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), "%", "~"
    )
