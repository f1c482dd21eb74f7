"""Multiset unions and differences of DataFrames.

Columns are matched by name and must have equal types. Comparisons are null-safe. The columns in
``ignore``, typically the load time, are excluded from both the comparison and the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import (
    quote_identifiers,
    quote_identifier,
    row_digest,
    row_hash,
)
from quayside.operators.columns import align_columns, drop_columns, columns_except
from quayside.operators.skew import repeat_rows
from quayside.schemas import CATEGORY_COLUMN, LOAD_TIME_COLUMN
from quayside.scratch import materialize

# Limits on the 8-byte row hashes broadcast, and the values pushed down, when pruning a history.
_MAX_BROADCAST_HASHES = 5_000_000
_MAX_PUSHED_VALUES = 200

# Loads are hashed into this many groups, which bounds the list of changed groups for any table.
_LOAD_GROUPS = 1 << 16


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the union of both DataFrames, keeping duplicates."""
    return left.union(align_columns(right, left.schema))


def union_distinct(
    left: DataFrame, right: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated union of both DataFrames."""
    return union_all(
        drop_columns(left, *ignore), drop_columns(right, *ignore)
    ).distinct()


def except_all(
    incoming: DataFrame, existing: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the multiset difference of ``incoming`` minus ``existing``.

    Equivalent to ``DataFrame.exceptAll``, without building all copies of a row in one task's memory.
    """
    return _explode_surplus(
        count_copies(drop_columns(incoming, *ignore), drop_columns(existing, *ignore))
    )


def except_all_per_source(
    incoming: DataFrame,
    existing: DataFrame,
    source: str,
    ignore: Sequence[str] = (),
    spread: bool = True,
) -> DataFrame:
    """Return the rows ``existing`` would gain by appending each ``source``'s ``except_all`` in turn.

    Regardless of order, each row is topped up to its maximum count in any one source. So if every
    source fits in one task, disable ``spread`` to save a pass in ``repeat_rows``.
    """
    columns = quote_identifiers(columns_except(incoming, source, *ignore))
    source_counts = incoming.groupBy(*columns, source).agg(
        F.expr("count(*) AS left_copies")
    )
    weighted = union_all(
        source_counts.selectExpr(*columns, "left_copies", "0L AS right_copies"),
        _add_copy_counts(drop_columns(existing, *ignore), 0, 1),
    )
    return _explode_surplus(_aggregate_copy_counts(weighted, left="max"), spread)


def count_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences on both sides, as ``left_copies`` and ``right_copies``.

    Uses a single aggregation rather than a join, so duplicates are combined before the shuffle.
    """
    return _aggregate_copy_counts(
        union_all(_add_copy_counts(left, 1, 0), _add_copy_counts(right, 0, 1))
    )


def snapshot_diff(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between a table and its snapshot, with both counts.

    Unchanged loads are filtered out first, so their rows are not shuffled. Both inputs are
    therefore read more than once and should be plain scans.
    """
    snapshot = align_columns(snapshot, table.schema)
    if {(LOAD_TIME_COLUMN, "timestamp"), (CATEGORY_COLUMN, "string")} <= set(
        table.dtypes
    ):
        may_differ = _in_changed_load(table, snapshot)
        table = table.filter(may_differ)
        snapshot = snapshot.filter(may_differ)
    return (
        count_copies(table, snapshot)
        .filter("left_copies != right_copies")
        .withColumnsRenamed(
            {"left_copies": "table_copies", "right_copies": "snapshot_copies"}
        )
    )


def reconcile_copy(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return one row of counts showing whether ``copy`` contains exactly the rows of ``source``."""
    source_count = F.col("left_copies")
    copy_count = F.col("right_copies")
    return count_copies(source, copy).agg(
        F.zeroifnull(F.sum(source_count)).alias("source_rows"),
        F.zeroifnull(F.sum(copy_count)).alias("copy_rows"),
        F.count("*").alias("union_distinct_rows"),
        F.zeroifnull(F.sum(surplus_count(source_count, copy_count))).alias(
            "missing_rows"
        ),
        F.zeroifnull(F.sum(surplus_count(copy_count, source_count))).alias(
            "extra_rows"
        ),
    )


def surplus_count(count: Column, baseline: Column) -> Column:
    """Return ``count - baseline``, floored at 0."""
    return F.greatest(count - baseline, F.lit(0))


def prune_history(
    history: DataFrame, batch: DataFrame, cluster_column: str
) -> DataFrame:
    """Drop rows of a large history that cannot match a small batch, without shuffling the history.

    The batch's values of ``cluster_column``, by which stored files tend to be clustered, are pushed
    down to the scan, and its row hashes are broadcast. Either step is skipped if it exceeds its
    size limit. A hash collision only retains an extra row.
    """
    hash_expr = row_hash(history.columns)
    batch_keys = batch.select(
        hash_expr.alias("_hash"), quote_identifier(cluster_column)
    )
    hashes = materialize(batch_keys.distinct(), "hashes")
    history = prune_by_batch_values(history, hashes, cluster_column)
    if hashes.count() > _MAX_BROADCAST_HASHES:
        return history
    broadcast_hashes = F.broadcast(hashes.select("_hash"))
    return history.join(broadcast_hashes, hash_expr == F.col("_hash"), "left_semi")


def prune_by_batch_values(history: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Filter a scan to nulls and the batch's values in column ``name``, if their cardinality is low."""
    column = F.col(quote_identifier(name))
    values = [
        value
        for (value,) in batch.select(column).distinct().take(_MAX_PUSHED_VALUES + 1)
    ]
    if len(values) > _MAX_PUSHED_VALUES:
        return history
    return history.filter(column.isin(values) | column.isNull())


def _in_changed_load(table: DataFrame, snapshot: DataFrame) -> Column:
    """Build a predicate for rows loaded after the snapshot, or whose load group has changed since.

    As in ``repeated_loads``, rows are fingerprinted by their count and the exact sums of two 64-bit
    hashes of each row's digest. A group is unchanged if all three match on both sides.
    """
    (last_load_micros,) = snapshot.agg(F.unix_micros(F.max(LOAD_TIME_COLUMN))).first()
    if last_load_micros is None:
        return F.lit(True)
    is_newer = F.col(LOAD_TIME_COLUMN) > F.timestamp_micros(F.lit(last_load_micros))
    group_expr = (
        f"pmod(xxhash64({LOAD_TIME_COLUMN}, {CATEGORY_COLUMN}), {_LOAD_GROUPS})"
    )

    combined = union_all(
        _add_copy_counts(table, 1, 0), _add_copy_counts(snapshot, 0, 1)
    )
    digests = combined.filter(~is_newer | F.isnull(LOAD_TIME_COLUMN)).select(
        F.expr(f"{group_expr} AS load_group"),
        F.expr("left_copies - right_copies AS sign"),
        row_digest(table.schema, [LOAD_TIME_COLUMN]).alias("digest"),
        LOAD_TIME_COLUMN,
    )
    hashes = (
        F.xxhash64(F.lit(seed), "digest", LOAD_TIME_COLUMN).cast("decimal(28, 0)")
        for seed in (1, 2)
    )
    mismatches = (F.sum(F.col("sign") * value) != 0 for value in (1, *hashes))
    groups = digests.groupBy("load_group").agg(F.greatest(*mismatches).alias("changed"))
    changed_ids = [str(row.load_group) for row in groups.filter("changed").collect()]
    return (
        is_newer | F.expr(f"{group_expr} IN ({', '.join(changed_ids)})")
        if changed_ids
        else is_newer
    )


def _add_copy_counts(df: DataFrame, left: int, right: int) -> DataFrame:
    return df.selectExpr("*", f"{left}L AS left_copies", f"{right}L AS right_copies")


def _aggregate_copy_counts(weighted: DataFrame, left: str = "sum") -> DataFrame:
    grouped = weighted.groupBy(
        quote_identifiers(columns_except(weighted, "left_copies", "right_copies"))
    )
    return grouped.agg(
        F.expr(f"{left}(left_copies) AS left_copies"),
        F.expr("sum(right_copies) AS right_copies"),
    )


def _explode_surplus(counts: DataFrame, spread: bool = True) -> DataFrame:
    surplus = counts.withColumn("left_copies", F.expr("left_copies - right_copies"))
    return repeat_rows(surplus.drop("right_copies"), "left_copies", spread)
