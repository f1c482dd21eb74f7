"""Distributed file listings with ``path``, ``size_bytes`` and ``modified_at`` columns.

Unlike Spark's file sources, these include empty files and names that start with ``_`` or ``.``.
Only Hadoop checksum files and files that are still being written are excluded.
"""

import errno
import os
import re
import sys
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folder import Folder
from quayside.sources.store import (
    TEMP_FILE_SUFFIX,
    Batches,
    FileSystemCache,
    create_string_df,
)

# Pickle this module's task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES = "path string, size_bytes bigint, modified_ms bigint"
_PAGE_ENTRIES = 10_000

_NO_UPLOAD = rf"(?:/\.[^/]*\.crc|{re.escape(TEMP_FILE_SUFFIX)})\z"

# Matches a glob token: an escape sequence, character class, alternation or any other character.
_GLOB_TOKEN = re.compile(r"\\.|\[[^]]+]|\{[^}]*}|.", re.DOTALL)


def list_files(spark: SparkSession, folders: Collection[str]) -> DataFrame:
    """Recursively list all files at or under the given URIs.

    Folders are listed in parallel. With fewer folders than cores, the work is split by subfolder.
    """
    by_subfolder = len(folders) < spark.sparkContext.defaultParallelism
    return list_files_under(create_string_df(spark, path=folders), by_subfolder)


def list_files_under(folders: DataFrame, by_subfolder: bool = False) -> DataFrame:
    """Recursively list all files at or under the URIs in the ``path`` column."""
    entries = folders.selectExpr(
        "path", "bigint(NULL) size_bytes", "bigint(NULL) modified_ms"
    )
    if by_subfolder:
        children = FileSystemCache.map(
            entries, partial(_expand_folders, recursive=False), _ENTRIES
        )
        entries = children.repartition(
            folders.sparkSession.sparkContext.defaultParallelism, "path"
        )
    return _filter_files(
        FileSystemCache.map(entries, partial(_expand_folders, recursive=True), _ENTRIES)
    )


def find_files(paths: DataFrame) -> DataFrame:
    """Return metadata for the URIs in the ``path`` column that are existing files."""
    return _filter_files(
        FileSystemCache.map(paths.select("path"), _stat_paths, _ENTRIES)
    )


def match_files(spark: SparkSession, patterns: Collection[str]) -> DataFrame:
    """List the distinct files at or under paths that match any of the glob patterns."""
    folders, regexes = zip(*(_split_glob(spark, pattern) for pattern in patterns))
    files = list_files(spark, set(folders))
    matched_df = files.filter(
        F.col("path").rlike(rf"\A(?:{'|'.join(regexes)})(?:/|\z)")
    )
    return matched_df.distinct() if len(set(folders)) > 1 else matched_df


def watch_files(
    spark: SparkSession,
    folders: Collection[str],
    version: Collection[str] = ("path", "size_bytes", "modified_at"),
) -> DataFrame:
    """Stream the files under the given URIs, deduplicated on the ``version`` columns.

    Each trigger lists the folders on executors. Spark's state store tracks previously seen files.
    """
    triggers = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    watched_folders = triggers.select(F.explode(F.lit(list(folders))).alias("path"))
    return list_files_under(watched_folders, by_subfolder=True).dropDuplicates(
        list(version)
    )


def _split_glob(spark: SparkSession, pattern: str) -> tuple[str, str]:
    """Return a glob's base URI before the first wildcard and a regex for the full pattern."""
    literal_prefix = re.match(r"(?s)(?:\\.|[^\\*?\[{])*", pattern)[0]
    if literal_prefix != pattern:
        literal_prefix = literal_prefix[: literal_prefix.rfind("/") + 1]
    folder = Folder(spark, re.sub(r"(?s)\\(.)", r"\1", literal_prefix) or ".")
    if not folder.exists():
        raise FileNotFoundError(f"there is nothing at {folder.uri}")
    glob_suffix = pattern[len(literal_prefix) :].rstrip("/")
    return folder.uri, re.escape(folder.uri) + (
        glob_suffix and f"/{_glob_to_regex(glob_suffix)}"
    )


def _glob_to_regex(pattern: str) -> str:
    def translate_token(token: str) -> str:
        if len(token) == 1:
            return {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token))
        if token.startswith("{"):
            return f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})"
        return (
            token.replace("[!", "[^", 1)
            if token.startswith("[")
            else re.escape(token[1])
        )

    return "".join(map(translate_token, _GLOB_TOKEN.findall(pattern)))


def _filter_files(entries: DataFrame) -> DataFrame:
    return entries.filter(
        f"size_bytes IS NOT NULL AND path NOT RLIKE r'{_NO_UPLOAD}'"
    ).selectExpr("path", "size_bytes", "timestamp_millis(modified_ms) AS modified_at")


def _to_entry_batches(entries: Iterable[tuple[str, fs.FileInfo]]) -> Batches:
    """Yield Arrow batches of paths with size and modification time, both null for non-files."""
    for chunk in batched(entries, _PAGE_ENTRIES):
        infos = [info if info.is_file else None for _, info in chunk]
        yield pa.record_batch(
            {
                "path": pa.array([uri for uri, _ in chunk], pa.string()),
                "size_bytes": pa.array(
                    [info and info.size for info in infos], pa.int64()
                ),
                "modified_ms": pa.array(
                    [info and info.mtime_ns // 1_000_000 for info in infos], pa.int64()
                ),
            }
        )


def _expand_folders(
    batches: Batches, stores: FileSystemCache, recursive: bool
) -> Batches:
    """Expand each folder entry into its contents and pass file entries through unchanged."""

    def list_entries(uris: list[str]) -> Iterator[tuple[str, fs.FileInfo]]:
        for uri in uris:
            file_system, folder = stores.locate(uri)
            for info in _walk(
                file_system, file_system.get_file_info(folder), recursive
            ):
                yield uri + info.path.removeprefix(folder), info

    for batch in batches:
        files = batch.filter(batch["size_bytes"].is_valid())
        yield pa.record_batch(files.columns, names=files.column_names)
        yield from _to_entry_batches(
            list_entries(batch["path"].filter(batch["size_bytes"].is_null()).tolist())
        )


def _walk(
    file_system: fs.FileSystem, root: fs.FileInfo, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Walk ``root``, paginating local listings. Arrow has no pagination for other file systems."""
    if root.type != fs.FileType.Directory:
        yield root
    elif isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(root.path) as entries:
            for page in batched(entries, _PAGE_ENTRIES):
                for info in file_system.get_file_info([entry.path for entry in page]):
                    yield from _walk(file_system, info, True) if recursive else [info]
    else:
        selector = fs.FileSelector(root.path, allow_not_found=True, recursive=recursive)
        yield from file_system.get_file_info(selector)


def _stat_paths(batches: Batches, stores: FileSystemCache) -> Batches:
    def stat_uri(uri: str) -> tuple[str, fs.FileInfo]:
        file_system, path = stores.locate(uri)
        try:
            return uri, file_system.get_file_info(path)
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return uri, fs.FileInfo(path, fs.FileType.NotFound)

    for batch in batches:
        yield from _to_entry_batches(map(stat_uri, batch["path"].to_pylist()))
