"""Row counts and distinct counts. Rows containing nulls are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifiers, row_digest, row_hash
from quayside.operators.columns import columns_except
from quayside.schemas import ARTIST_KEY, CATEGORY_COLUMN, LOAD_TIME_COLUMN

# 2^14 buckets give a standard error of 0.8 percent at 16 kB per sketch.
_SKETCH_BITS = 14


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the total count, including duplicates, as ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of values in ``columns``."""
    return df.select(quote_identifiers(columns)).distinct()


def distinct_row_count(
    df: DataFrame, ignore: Sequence[str] = (LOAD_TIME_COLUMN,)
) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_distinct_rows`` and ``n_business_rows``.

    ``n_business_rows`` is the distinct count excluding the ``ignore`` columns. Scans the input once
    and shuffles digests instead of the wide rows.
    """
    business_digest = row_digest(df.schema, ignore).alias("_row")
    return (
        df.groupBy(
            business_digest,
            *quote_identifiers(name for name in df.columns if name in ignore)
        )
        .agg(F.count("*").alias("_copies"))
        .groupBy("_row")
        .agg(F.sum("_copies").alias("_copies"), F.count("*").alias("_variants"))
        .agg(
            F.zeroifnull(F.sum("_copies")).alias("n_rows"),
            F.zeroifnull(F.sum("_variants")).alias("n_distinct_rows"),
            F.count("*").alias("n_business_rows"),
        )
    )


def approx_distinct_rows(table: DataFrame, artist: str = ARTIST_KEY) -> DataFrame:
    """Count rows and estimate the number of distinct business rows and artists per category.

    Only fixed-size HyperLogLog sketches are shuffled.
    """

    def estimate_cardinality(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS))

    return table.groupBy(CATEGORY_COLUMN).agg(
        F.count("*").alias("n_rows"),
        estimate_cardinality(
            row_hash(columns_except(table, CATEGORY_COLUMN, LOAD_TIME_COLUMN))
        ).alias("approx_business_rows"),
        estimate_cardinality(F.when(F.isnotnull(artist), F.xxhash64(artist))).alias(
            "approx_artists"
        ),
    )
