"""Write rows in random order to equal-sized shards using a two-pass external shuffle.

The first pass partitions rows by a seeded content hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a
uniformly random permutation of all rows, which is split into shards.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, NumericType, StringType, StructField

from quayside.folder import escape_glob
from quayside.functions.columns import row_digest
from quayside.llm.arrays import counts_to_offsets
from quayside.llm.frames import column, unpack_row, pack_row
from quayside.operators.skew import PIECE_ROWS, get_task_count
from quayside.scratch import materialize, scratch_scope

# Caps the broadcast array of bucket offsets at 64 MB.
_MAX_BUCKETS = 1 << 23


@scratch_scope()
def write_shuffled_shards(
    rows: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Write all rows to the new directory ``path`` as ``shard=N/*.parquet`` and read them back.

    Adds ``shard`` and ``slot`` (position within the shard) columns, numbered consecutively from
    zero. Files are sorted by slot, and shard row counts differ by at most one. The output is
    deterministic for the same rows and parameters, regardless of input order or cluster.

    No column gets special handling: nulls and long texts are written unchanged, and duplicate rows
    are shuffled independently. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = rows.sparkSession
    row_size = sum(map(_estimate_bytes, rows.schema)).alias("size")
    hashed_df = rows.select(
        pack_row(), row_digest(rows.schema).alias("digest"), row_size
    )
    digest_counts_df = materialize(
        hashed_df.groupBy("digest", "size").count(), "census"
    )
    total_bytes, max_copies = digest_counts_df.selectExpr(
        "nvl(sum(size * count), 0)", "max(count)"
    ).first()
    num_buckets = max(shards, ceil(total_bytes / bucket_bytes))
    if num_buckets > _MAX_BUCKETS:
        raise ValueError(f"{num_buckets} buckets are too many; raise bucket_bytes")

    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "digest", "copy"), F.lit(num_buckets)
    ).alias("bucket")
    bucket_counts = _explode_copies(digest_counts_df).groupBy(bucket).count().toArrow()
    bucket_sizes = np.zeros(num_buckets, np.int64)
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_offsets = spark.sparkContext.broadcast(counts_to_offsets(bucket_sizes))
    rows_per_shard, remainder = divmod(bucket_sizes.sum(), shards)
    shard_offsets = counts_to_offsets(rows_per_shard + (np.arange(shards) < remainder))
    schema = hashed_df.selectExpr("row", "0L AS slot", "0 AS shard").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def shuffle_bucket(key: tuple, table: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        # Sort before shuffling so the result does not depend on input row order.
        order = pc.sort_indices(table["digest"]).to_numpy().copy()
        _fisher_yates_shuffle(order, seed, bucket_id)
        positions = bucket_offsets.value[bucket_id] + np.arange(len(order))
        shard_ids = shard_offsets.searchsorted(positions, "right") - 1
        assignments = {"slot": positions - shard_offsets[shard_ids], "shard": shard_ids}
        return pa.table({"row": table["row"].take(order), **assignments}).cast(
            arrow_schema
        )

    salted_df = _salt_duplicates(
        hashed_df.drop("size"), digest_counts_df, (max_copies or 0) > 1
    )
    by_bucket = salted_df.select("row", "digest", bucket).groupBy("bucket")
    shuffled_df = by_bucket.applyInArrow(shuffle_bucket, schema)
    output_df = unpack_row(shuffled_df, ["slot", "shard"]).sortWithinPartitions(
        "shard", "slot"
    )
    output_df.write.partitionBy("shard").parquet(path)
    return spark.read.schema(output_df.schema).parquet(escape_glob(path))


def _fisher_yates_shuffle(values: np.ndarray, seed: int, bucket_id: int) -> None:
    """Shuffle in place. NumPy's legacy RNG uses Fisher-Yates and is stable across releases."""
    np.random.RandomState([seed % 2**32, bucket_id]).shuffle(values)


def _estimate_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of a field's value in bytes."""
    if isinstance(field.dataType, NumericType):
        return F.lit(8).cast("bigint")
    value = column(field.name)
    if not isinstance(field.dataType, StringType | BinaryType):
        value = F.to_json(F.array(value))
    return F.nvl(F.octet_length(value), F.lit(0)).cast("bigint") + 8


def _salt_duplicates(
    df: DataFrame, digest_counts_df: DataFrame, has_duplicates: bool
) -> DataFrame:
    """Add a ``copy`` index as a salt so duplicate rows do not all hash to the same bucket."""
    if not has_duplicates:
        return df.withColumn("copy", F.lit(0).cast("bigint"))
    duplicate_keys_df = materialize(
        digest_counts_df.where("count > 1").select("digest"), "repeated"
    )
    by_digest = df.join(duplicate_keys_df, "digest", "left_semi").groupBy("digest")
    counts_df = materialize(
        by_digest.agg(F.expr("first(row) row"), F.expr("count(*) count")), "rows"
    )
    unique_df = df.join(duplicate_keys_df, "digest", "left_anti").withColumn(
        "copy", F.lit(0)
    )
    return unique_df.unionByName(_explode_copies(counts_df))


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Replicate each row ``count`` times, spreading large counts across tasks to avoid skew."""
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {PIECE_ROWS}L)) AS start"
    )
    overflow_df = chunks_df.where("start > 0").repartition(
        get_task_count(counts_df.sparkSession)
    )
    copy_index = F.expr(
        f"explode(sequence(start, least(start + {PIECE_ROWS}, count) - 1))"
    )
    return (
        chunks_df.where("start = 0")
        .union(overflow_df)
        .withColumn("copy", copy_index)
        .drop("start", "count")
    )
