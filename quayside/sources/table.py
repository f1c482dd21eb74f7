"""Path-based tables stored as flat directories of Snappy Parquet files, readable by any tool.

A table is unordered, has no primary key and may contain duplicates. Every write is atomic and
touches only the affected files. There is no locking: appends may run concurrently, but a job that
replaces rows or reads a ledger needs exclusive access to the table.
"""

import logging
import posixpath
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.folder import Folder, escape_glob
from quayside.operators.columns import align_columns
from quayside.sources.publish import (
    LEDGERS,
    TableTransaction,
    finish_pending,
    is_committed,
    list_committed_files,
)

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]
Ledgers = Mapping[str, DataFrame]

# Spark file names include a random UUID and the codec, so equal names imply identical content.
_UNIQUE_SNAPPY_FILE = re.compile(r"part-\d+-[0-9a-f-]{36}[-.]c\d+\.snappy\.parquet")


@dataclass(frozen=True)
class LoadResult:
    """Load metrics. ``table_rows`` is the table's row count after the load, if computed."""

    first_load: bool
    rows_added: int
    table_rows: int | None = None


@dataclass(frozen=True)
class RewriteResult:
    """The number of files replaced and rows written by a rewrite."""

    files_replaced: int
    rows_written: int


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table, first completing any transaction left pending by an interrupted job."""
    return _read_all(_open(spark, table))


def count_rows(spark: SparkSession, table: str) -> int:
    """Return a table's row count from its Parquet footers."""
    return _read_all(_open(spark, table), StructType()).count()


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the path contains data. An unreadable table is not treated as missing."""
    return _open(spark, table).any_name() is not None


def list_table_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``name`` and ``size_bytes`` of each data file in a table."""
    files_df = spark.read.format("binaryFile").load(
        escape_glob(_open(spark, table).uri)
    )
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS name", "length AS size_bytes"
    )


def has_load(spark: SparkSession, table: str, load_id: str) -> bool:
    return is_committed(_open(spark, table), load_id)


def read_load(spark: SparkSession, table: str, load_id: str) -> DataFrame:
    """Read the rows added by one load. Fails if a rewrite has replaced the load's files."""
    folder = _open(spark, table)
    files = list_committed_files(folder, load_id)
    return _read_files(folder, files) if files else _read_all(folder).limit(0)


def read_unshared_files(spark: SparkSession, table: str, other_table: str) -> DataFrame:
    """Read a table, skipping files it shares with ``other_table`` as a result of ``copy_table``."""
    folder = _open(spark, table)
    df, names = _read_all(folder), set(folder.names())
    shared_files = names.intersection(
        filter(_UNIQUE_SNAPPY_FILE.fullmatch, _open(spark, other_table).names())
    )
    return (
        _read_files(folder, sorted(names - shared_files), df.schema)
        if shared_files
        else df
    )


def append_or_create(
    batch_df: DataFrame,
    table: str,
    load_id: str | None = None,
    ledgers: Ledgers | None = None,
    before_publish: Callable[[], object] = lambda: None,
) -> LoadResult:
    """Append a batch to a table, creating the table if needed. Existing rows are not rewritten.

    Columns are matched by name; any other schema difference raises ``SchemaMismatch`` before
    writing. An already committed ``load_id`` is a no-op, which makes retries idempotent.
    ``ledgers`` are entries for ``read_ledger``, committed together with the rows. ``before_publish``
    is called after the batch has been validated and staged, but before the table is modified.
    """
    folder = _open(batch_df.sparkSession, table)
    sample_file = _find_any_file(folder)
    if sample_file is not None:
        batch_df = align_columns(batch_df, _read_files(folder, [sample_file]).schema)
    if load_id is not None and is_committed(folder, load_id):
        log.info("%s already holds load %s", table, load_id)
        return LoadResult(first_load=False, rows_added=0)
    with TableTransaction(folder, load_id) as txn:
        rows_added = _stage(txn, batch_df, ledgers, skip_empty=sample_file is not None)
        before_publish()
    log.info(
        "%s: %s, %d rows",
        table,
        "appended" if sample_file else "first load",
        rows_added,
    )
    return LoadResult(first_load=sample_file is None, rows_added=rows_added)


def overwrite_table(df: DataFrame, table: str) -> RewriteResult:
    """Overwrite a table with ``df``, creating the table if needed.

    Raises ``ValueError`` if ``df`` reads from the table itself; use ``rewrite_table`` for that.
    """
    folder = _open(df.sparkSession, table)
    source_folders = {posixpath.dirname(unquote(uri)) for uri in df.inputFiles()}
    if any(map(folder.holds, source_folders)):
        raise ValueError(f"refusing to overwrite {table} from its own files")
    return _replace(folder, _list_file_names(folder), df)


def copy_table(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite ``target`` with an independent copy of the table at ``source``.

    Files present in both tables are left in place, so refreshing an earlier copy is incremental.
    Files of unknown origin or codec are rewritten.
    """
    source_folder = _open(spark, source)
    target_folder = _open(spark, target)
    if source_folder.holds(target_folder.uri) or target_folder.holds(source_folder.uri):
        raise ValueError(
            f"refusing to overwrite {target} from its own files in {source}"
        )
    source_files = set(source_folder.names())
    if (
        not source_files
        or not all(map(_UNIQUE_SNAPPY_FILE.fullmatch, source_files))
        or _has_file_sink_metadata(source_folder)
    ):
        overwrite_table(_read_all(source_folder), target)
        return
    target_files = set(_list_file_names(target_folder))
    with TableTransaction(target_folder) as txn:
        txn.add_copies(source_folder, source_files - target_files)
        txn.withdraw(target_files - source_files)
    log.info(
        "%s: copied %d of the %d files of %s",
        target,
        len(source_files - target_files),
        len(source_files),
        source,
    )


def rewrite_table(
    spark: SparkSession,
    table: str,
    transform: Transform,
    files: Sequence[str] | None = None,
) -> RewriteResult:
    """Rewrite the given files (all files by default), applying ``transform`` to their rows."""
    folder = _open(spark, table)
    all_files = _list_file_names(folder)
    if files is None or set(files) == set(all_files):
        return _replace(folder, all_files, transform(_read_all(folder)))
    return _replace(folder, files, transform(_read_files(folder, files)))


def merge_batch(
    batch_df: DataFrame,
    table: str,
    affected: Transform,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    ledgers: Ledgers | None = None,
) -> RewriteResult:
    """Merge a batch into a table, creating it if needed and rewriting as few files as possible.

    ``affected`` filters the existing rows to those affected by the batch. Files containing any such
    row are replaced by ``combine(their rows, batch_df)``.
    """
    folder = _open(batch_df.sparkSession, table)
    affected_files = []
    if _find_any_file(folder) is not None:
        existing_df = _read_all(folder)
        batch_df = align_columns(batch_df, existing_df.schema)
        affected_files = _find_matching_files(existing_df, affected)
    merged_df = combine(_read_files(folder, affected_files, batch_df.schema), batch_df)
    return _replace(
        folder, affected_files, align_columns(merged_df, batch_df.schema), ledgers
    )


def delete_matching(
    table: str, deletes_df: DataFrame, on: list[str] | Column
) -> RewriteResult:
    """Delete the rows that match ``deletes_df``, rewriting only the files containing a match."""
    folder = _open(deletes_df.sparkSession, table)
    if _find_any_file(folder) is None:
        raise FileNotFoundError(f"there is no table at {table}")
    existing_df = _read_all(folder)
    affected_files = _find_matching_files(
        existing_df, lambda df: df.join(deletes_df, on, "left_semi")
    )
    if not affected_files:
        return RewriteResult(files_replaced=0, rows_written=0)
    remaining_df = _read_files(folder, affected_files, existing_df.schema).join(
        deletes_df, on, "left_anti"
    )
    return _replace(
        folder, affected_files, align_columns(remaining_df, existing_df.schema)
    )


def read_ledger(spark: SparkSession, table: str, name: str) -> DataFrame | None:
    """Read the ledger ``name`` (e.g. the processed uploads), or return None if it does not exist."""
    folder = _open(spark, table)
    ledger_path = f"{LEDGERS}/{name}"
    return _read_files(folder, [ledger_path]) if folder.exists(ledger_path) else None


def filter_not_in_ledger(df: DataFrame, table: str, name: str) -> DataFrame:
    """Return the rows of ``df`` not yet recorded in the table's ledger ``name``."""
    ledger_df = read_ledger(df.sparkSession, table, name)
    return (
        df if ledger_df is None else df.join(ledger_df, ledger_df.columns, "left_anti")
    )


def _open(spark: SparkSession, table: str) -> Folder:
    folder = Folder(spark, table)
    finish_pending(folder)
    return folder


def _replace(
    folder: Folder, files: Sequence[str], df: DataFrame, ledgers: Ledgers | None = None
) -> RewriteResult:
    with TableTransaction(folder) as txn:
        is_append = not files and folder.any_name() is not None
        rows_written = _stage(txn, df, ledgers, skip_empty=is_append)
        txn.withdraw(files)
    log.info(
        "%s: wrote %d rows in place of %d files", folder.uri, rows_written, len(files)
    )
    return RewriteResult(files_replaced=len(files), rows_written=rows_written)


def _stage(
    txn: TableTransaction, df: DataFrame, ledgers: Ledgers | None, skip_empty: bool
) -> int:
    """Stage ``df`` and return its row count. The small ledger writes run concurrently."""
    futures = []
    with ThreadPoolExecutor() as pool:
        for name, entries_df in (ledgers or {}).items():
            write_ledger = inheritable_thread_target(df.sparkSession)(
                txn.add_ledger_entries
            )
            futures.append(pool.submit(write_ledger, name, entries_df))
        rows_written = txn.add_rows(df, skip_empty)
    for future in futures:
        future.result()
    return rows_written


def _find_matching_files(df: DataFrame, row_filter: Transform) -> list[str]:
    """Return the files with a row passing ``row_filter``. Only file names reach the driver."""
    matched_df = row_filter(df.selectExpr("*", "_metadata.file_name AS _file"))
    return [
        unquote(name) for (name,) in matched_df.select("_file").distinct().collect()
    ]


def _find_any_file(folder: Folder) -> str | None:
    name = folder.any_name()
    if name is not None:
        _require_plain_table(folder, [name])
    return name


def _list_file_names(folder: Folder) -> list[str]:
    names = folder.names()
    if names:
        _require_plain_table(folder, names)
    return names


def _require_plain_table(folder: Folder, names: Sequence[str]) -> None:
    """Raise if the directory layout would hide newly added files from Spark readers."""
    non_part_names = (name for name in names if not name.startswith("part-"))
    if (
        not folder.is_folder()
        or any(map(folder.is_folder, non_part_names))
        or _has_file_sink_metadata(folder)
    ):
        raise ValueError(
            f"{folder.uri} is not a flat folder of Parquet files; copy it into one"
        )


def _has_file_sink_metadata(folder: Folder) -> bool:
    """Return whether the directory has a metadata log from Spark's streaming file sink."""
    return folder.exists("_spark_metadata")


def _read_all(folder: Folder, schema: StructType | None = None) -> DataFrame:
    if folder.any_name() is None:
        raise FileNotFoundError(f"there is no table at {folder.uri}")
    path = folder.uri if _has_file_sink_metadata(folder) else escape_glob(folder.uri)
    return folder.spark.read.load(path, "parquet", schema)


def _read_files(
    folder: Folder, names: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    paths = [escape_glob(folder.child(name)) for name in names]
    return folder.spark.read.load(paths, "parquet", schema)
