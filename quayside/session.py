"""Spark session settings tuned for ingesting large numbers of small files."""

from pyspark.sql import SparkSession

from quayside.operators.skew import get_task_count


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ingestion defaults to a session without overriding explicit configuration.

    None of these settings affects query results.
    """
    defaults = {
        # The 4 MB default would limit each task to 32 small files and produce tiny output files.
        "spark.sql.files.openCostInBytes": "32k",
        # The default limit would launch one listing task per file in a micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_count(spark)
        ),
        # Late events are never dropped, so streaming state is unbounded and must stay off-heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # The JVM won't JIT-compile larger methods, which parsing a very wide schema would generate.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Unlike the legacy INT96 encoding, this one carries min/max statistics for load times.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Build a UTC session. The master and resources come from spark-submit or ``settings``."""
    builder = SparkSession.builder.appName("quayside").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return apply_defaults(builder.getOrCreate())
