"""Projections and filters that prepare a batch's columns for storage."""

import re
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import quote_identifiers, quote_identifier
from quayside.functions.objects import key_category
from quayside.schemas import CATEGORY_COLUMN, INDEX_COLUMN, LOAD_TIME_COLUMN

LoadTime = datetime | Column | None


class SchemaMismatch(ValueError):
    """Raised when column names or types do not match the expected schema."""


def tag_category(
    df: DataFrame, category: str | None = None, name: str = CATEGORY_COLUMN
) -> DataFrame:
    """Add a category column, derived from ``object_key`` unless ``category`` is given."""
    value = key_category(F.col("object_key")) if category is None else F.lit(category)
    return df.withColumn(name, value)


def stamp_ingest_time(
    df: DataFrame, load_time: LoadTime = None, name: str = LOAD_TIME_COLUMN
) -> DataFrame:
    """Add a load timestamp from a ``datetime`` or a column, defaulting to the current time.

    The clock is read once, so every action on the result sees the same timestamp. A naive
    ``datetime`` is treated as UTC.
    """
    if load_time is None:
        load_time = datetime.now(UTC)
    if isinstance(load_time, datetime):
        load_time = F.lit(
            load_time if load_time.tzinfo else load_time.replace(tzinfo=UTC)
        )
    return df.withColumn(name, load_time)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by name, treating dots and spaces as literal characters."""
    return df if df.columns == list(names) else df.selectExpr(*quote_identifiers(names))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by exact name. Unlike ``DataFrame.drop``, matching is case-sensitive."""
    return select_columns(df, columns_except(df, *names))


def columns_except(df: DataFrame, *names: str) -> list[str]:
    return [column for column in df.columns if column not in names]


def rename_index(
    df: DataFrame, old_name: str = INDEX_COLUMN, new_name: str = "row_id"
) -> DataFrame:
    """Rename the exporter's row index column, preserving its values."""
    return df.withColumnRenamed(old_name, new_name)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Sanitize column names using the rules of ``clean_name``. Raises if the results collide."""
    clean_names = [re.sub(r"[ ()]", "_", name.strip(' "')) for name in df.columns]
    name_counts = Counter(name.lower() for name in clean_names)
    collisions = [
        raw
        for raw, name in zip(df.columns, clean_names)
        if name_counts[name.lower()] > 1
    ]
    if collisions:
        raise ValueError(f"these column names collide once cleaned: {collisions}")
    return df.toDF(*clean_names)


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Return the rows where ``column`` equals ``value`` exactly. Nulls never match."""
    return df.filter(F.col(quote_identifier(column)) == F.lit(value))


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``. Raises if the names or types differ."""
    expected, actual = (
        Counter(f"{field.name} {field.dataType.simpleString()}" for field in fields)
        for fields in (schema, df.schema)
    )
    if expected != actual:
        raise SchemaMismatch(
            f"missing columns: {list(expected - actual)}; unexpected columns: {list(actual - expected)}"
        )
    return select_columns(df, schema.names)
