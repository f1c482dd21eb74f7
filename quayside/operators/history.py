"""Load and change history, derived from the load timestamps of a table's rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifiers, row_digest, row_hash
from quayside.operators.columns import columns_except
from quayside.operators.copies import greatest_per_key, find_duplicates
from quayside.operators.ordering import OrderedWindow, running_sum
from quayside.operators.setops import surplus_count
from quayside.operators.skew import estimate_hot_keys
from quayside.schemas import (
    ARTIST_KEY,
    CATEGORY_COLUMN,
    LOAD_ID_COLUMNS,
    LOAD_TIME_COLUMN,
)


def ingest_report(table: DataFrame) -> DataFrame:
    """Report rows added, cumulative table size and a first-load flag per load time and category."""
    load_counts_df = table.groupBy(*LOAD_ID_COLUMNS).agg(
        F.count("*").alias("rows_added")
    )
    report_df = running_sum(
        load_counts_df, {"table_rows": F.col("rows_added")}, [LOAD_TIME_COLUMN]
    )
    first_load_time = report_df.agg(F.min(LOAD_TIME_COLUMN)).scalar()
    return report_df.withColumn(
        "first_load", F.col(LOAD_TIME_COLUMN) == first_load_time
    )


def load_novelty_report(table: DataFrame) -> DataFrame:
    """Count total rows and rows not ingested by earlier loads, per load time and category."""
    business_digest = row_digest(table.schema, [LOAD_TIME_COLUMN]).alias("business_row")
    load_counts_df = table.groupBy(business_digest, *LOAD_ID_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    copy_count = F.col("copies")
    window = OrderedWindow(
        ["business_row"],
        [LOAD_TIME_COLUMN],
        most_rows=_count_load_times(table).load_times,
    )
    cumulative_df = window.with_sum(load_counts_df, "so_far", copy_count)
    return cumulative_df.groupBy(*LOAD_ID_COLUMNS).agg(
        F.sum(copy_count).alias("n_rows"),
        F.sum(surplus_count(copy_count, F.col("so_far") - copy_count)).alias(
            "new_rows"
        ),
    )


def build_change_history(table: DataFrame, artist: str = ARTIST_KEY) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of an artist within a category.

    An artist's snapshot at each load time is its greatest row. A version covers ``n_loads``
    consecutive identical snapshots, from ``valid_from`` until the next version starts at
    ``valid_to``, which is null for the current version. Rows with a null artist are excluded.
    """
    key = [artist, CATEGORY_COLUMN]
    business_columns = quote_identifiers(columns_except(table, LOAD_TIME_COLUMN))
    keyed_df = table.dropna(subset=[artist])
    snapshot_key = [*key, LOAD_TIME_COLUMN]
    n_load_times, hot_keys, is_mostly_duplicates = _count_load_times(
        keyed_df,
        estimate_hot_keys(table.sparkSession, key),
        F.count("*") > 2 * F.approx_count_distinct(row_hash(snapshot_key)),
    )
    window = OrderedWindow(key, [LOAD_TIME_COLUMN], most_rows=n_load_times)
    deduplicate = partial(greatest_per_key, key=snapshot_key, order_by=[])
    # Shuffling all rows once is cheaper than shuffling the snapshots twice, unless deduplication
    # removes most rows.
    snapshots_df = deduplicate(
        keyed_df
        if is_mostly_duplicates
        else window.gather(keyed_df, hot_keys, deduplicate)
    )

    with_next_df = window.with_neighbour(
        snapshots_df, "_next", F.struct(*business_columns, LOAD_TIME_COLUMN), 1
    )
    next_time = F.col("_next")[LOAD_TIME_COLUMN]
    is_version_end = ~F.col("_next").eqNullSafe(
        F.struct(*business_columns, next_time.alias(LOAD_TIME_COLUMN))
    )
    with_end_time_df = with_next_df.withColumn(
        "_until", F.when(is_version_end, next_time)
    ).drop("_next")
    # Gaps and islands: a snapshot's version number is the count of versions that ended before it.
    end_flag = F.isnotnull("_until").cast("int")
    return (
        window.with_sum(with_end_time_df, "_ended", end_flag)
        .groupBy(*business_columns, (F.col("_ended") - end_flag).alias("_version"))
        .agg(
            F.min(LOAD_TIME_COLUMN).alias("valid_from"),
            F.max("_until").alias("valid_to"),
            F.count("*").alias("n_loads"),
        )
        .drop("_version")
    )


def repeated_loads(table: DataFrame) -> DataFrame:
    """Find loads with the same multiset of rows as an earlier load in the same category.

    Each load is fingerprinted by its row count and the exact sums of two 64-bit hashes of each
    row's digest. Sums are order-independent and partially aggregated before the shuffle, so a load
    of any size reduces to one small row and no pairwise comparison is needed.
    """
    digests_df = table.select(
        *LOAD_ID_COLUMNS, row_digest(table.schema, [LOAD_TIME_COLUMN]).alias("digest")
    )
    checksums = (
        F.sum(F.xxhash64(F.lit(seed), "digest").cast("decimal(28, 0)"))
        for seed in (1, 2)
    )
    loads_df = digests_df.groupBy(*LOAD_ID_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.concat_ws(" ", F.count("*"), *checksums).alias("contents"),
    )
    return find_duplicates(loads_df, "contents", [LOAD_TIME_COLUMN]).selectExpr(
        *LOAD_ID_COLUMNS,
        f"original.{LOAD_TIME_COLUMN} AS first_ingest_datetime",
        "n_rows",
    )


def _count_load_times(table: DataFrame, *extra_aggs: Column) -> Row:
    """Compute the approximate distinct count ``load_times`` and ``extra_aggs`` in one scan."""
    return table.agg(
        F.approx_count_distinct(LOAD_TIME_COLUMN).alias("load_times"), *extra_aggs
    ).first()
