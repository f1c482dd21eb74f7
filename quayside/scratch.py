"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quayside.folder import ManagedFolder, escape_glob

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave that setting out.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
        root = sc.getCheckpointDir()
    return ManagedFolder(spark, root, label)


def create_scoped_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a scratch folder that the enclosing ``scratch_scope``, if any, deletes on exit."""
    folder = create_scratch_folder(spark, label)
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space once and return a scan of the result.

    Downstream steps then all see the same rows, and Spark plans joins using the actual data size.
    """
    spark = df.sparkSession
    folder = create_scoped_folder(spark, label)
    df.write.parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(escape_glob(folder.uri))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data ``materialize`` wrote in this scope. Also works as a decorator.

    Intended for jobs that finish their writes before returning. A lazy DataFrame that depends on
    these intermediate results must not be used outside the scope.
    """
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
