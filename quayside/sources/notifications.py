"""Read object store notifications as deliveries: ``delivery_id``, ``received_at``, ``body``."""

from pyspark.sql import DataFrame, SparkSession

from quayside.folder import Folder, escape_glob
from quayside.sources.contents import read_whole_files
from quayside.sources.listing import match_files, watch_files


def read_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Read one delivery per file under ``folder``, regardless of name, formatting or validity."""
    return _as_deliveries(match_files(spark, [escape_glob(folder)]))


def stream_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one delivery per new or overwritten file under ``folder``."""
    watched_folder = Folder(spark, folder)
    if not watched_folder.exists():
        raise FileNotFoundError(f"there is nothing at {watched_folder.uri}")
    return _as_deliveries(watch_files(spark, [watched_folder.uri]))


def _as_deliveries(files: DataFrame) -> DataFrame:
    return read_whole_files(files).selectExpr(
        "xxhash64(path, modified_at, size_bytes) AS delivery_id",
        "modified_at AS received_at",
        "content AS body",
    )
