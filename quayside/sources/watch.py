"""Streaming source for an append-only Parquet directory, such as a delivery log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.folder import escape_glob


def watch_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``folder``, regardless of file age."""
    # With the default maxFileAge, Spark ignores a file moved in with a week-old modification time.
    return spark.readStream.load(
        escape_glob(folder), "parquet", schema, maxFileAge="36500d"
    )
