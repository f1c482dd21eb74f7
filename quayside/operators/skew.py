"""Helpers that keep tasks balanced under data skew, where one key has a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import row_hash

# Hot keys and heavily duplicated rows are processed in chunks of about this many rows.
PIECE_ROWS = 10_000

# Caps the broadcast list of hot keys. A key beyond the cap has under 1/10,000 of the rows.
_HOTTEST_KEYS = 10_000


def get_task_count(spark: SparkSession) -> int:
    """Return an explicit partition count for shuffles that Spark must not coalesce by size.

    Duplicate rows take up almost no shuffle bytes, however much work they represent.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_hot_keys(spark: SparkSession, key: Sequence[str]) -> Column:
    """Build an aggregate listing the ``row_hash`` of each key with over half a task's share of rows.

    This is a fixed-memory approximation, so it may affect partitioning but never results.
    """
    max_tracked = F.lit(_HOTTEST_KEYS)
    top_keys = F.call_function("approx_top_k", row_hash(key), max_tracked, max_tracked)
    threshold = F.greatest(F.count("*") / get_task_count(spark) / 2, F.lit(PIECE_ROWS))
    return F.filter(top_keys, lambda entry: entry["count"] > threshold)["item"]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join distinct ``rows`` to a ``lookup`` that has one row per key, salting the hot keys.

    Spark's adaptive skew handling does not split a join that directly follows an aggregation,
    which is how lookups are built. Salting affects only partitioning, not which rows match.
    ``rows`` is read twice and should be materialized.
    """
    hot_keys = (
        rows.groupBy(F.col(key).alias("_hot_key"))
        .agg(F.ceil(F.count("*") / PIECE_ROWS).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_hot_key")
        .limit(_HOTTEST_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot_key", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(row_hash(rows.columns), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def repeat_rows(df: DataFrame, count_column: str, spread: bool = True) -> DataFrame:
    """Replicate each row the number of times given in ``count_column``, and drop that column.

    Rows with high counts are split into chunks and repartitioned, so no single task produces all
    their copies. Other rows are not shuffled, but separating the two evaluates ``df`` twice.
    Without ``spread`` it is evaluated once, and one task expands a row's chunks sequentially.
    """
    count = F.col(count_column)
    if spread:
        low_count_rows = df.filter(count.between(1, PIECE_ROWS))
        hot_chunks = _split_copy_counts(df.filter(count > PIECE_ROWS), count_column)
        chunks = low_count_rows.unionByName(
            hot_chunks.repartition(get_task_count(df.sparkSession))
        )
    else:
        chunks = _split_copy_counts(df.filter(count > 0), count_column)
    explode_expr = F.explode(F.array_repeat(F.lit(True), count.cast("int")))
    return chunks.withColumn(count_column, explode_expr).drop(count_column)


def _split_copy_counts(df: DataFrame, count_column: str) -> DataFrame:
    """Split each row's positive count across rows with counts of at most ``PIECE_ROWS``."""
    count = F.col(count_column)
    offsets = F.sequence(
        F.lit(0).cast("bigint"), count - 1, F.lit(PIECE_ROWS).cast("bigint")
    )
    return (
        df.withColumn("_start", F.explode(offsets))
        .withColumn(count_column, F.least(count - F.col("_start"), F.lit(PIECE_ROWS)))
        .drop("_start")
    )
