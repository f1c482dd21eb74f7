"""Deduplication and duplicate detection.

Uses aggregations rather than windows, so groups of any size are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifiers
from quayside.operators.columns import columns_except
from quayside.operators.skew import lookup_join
from quayside.schemas import LOAD_TIME_COLUMN
from quayside.scratch import materialize


def greatest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Ties are broken by the remaining columns, with nulls ranked lowest.
    """
    sort_key = F.struct(
        *quote_identifiers([*order_by, *columns_except(df, *key, *order_by)])
    )
    greatest_df = df.groupBy(quote_identifiers(key)).agg(
        F.max(sort_key).alias("_greatest")
    )
    return greatest_df.select(*quote_identifiers(key), "_greatest.*").select(
        quote_identifiers(df.columns)
    )


def earliest_copies(table: DataFrame) -> DataFrame:
    """Deduplicate on the business columns, keeping the earliest load time."""
    business_rows = table.groupBy(
        quote_identifiers(columns_except(table, LOAD_TIME_COLUMN))
    )
    return business_rows.agg(F.min(LOAD_TIME_COLUMN).alias(LOAD_TIME_COLUMN)).select(
        quote_identifiers(table.columns)
    )


def find_duplicates(
    df: DataFrame, key_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows that have the same ``key_column`` value as an earlier row.

    The earliest matching row is attached as the ``original`` struct. Input rows must be distinct.
    """
    materialized_df = materialize(df, "copies")
    sort_key = F.struct(*order_by, *columns_except(df, key_column, *order_by))
    originals_df = (
        materialized_df.groupBy(key_column)
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    return lookup_join(materialized_df, originals_df, key_column, "inner").filter(
        sort_key != F.col("original")
    )
