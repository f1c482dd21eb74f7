"""Helpers for referencing columns and hashing rows."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# The default JSON timestamp formats truncate to milliseconds.
_LOSSLESS_JSON_OPTIONS = """map(
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive projection so that Catalyst cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def digest(text: Column) -> Column:
    """Return a string's 32-byte SHA-256, a collision-resistant key that is cheap to shuffle."""
    return F.unhex(F.sha2(text, 256))


def row_digest(schema: StructType, ignore: Collection[str] = ()) -> Column:
    """Return a null-safe ``digest`` of all columns except those in ``ignore``.

    The hash input is prefixed with the value lengths so that the concatenation is unambiguous.
    """
    values = [_to_string_sql(field) for field in schema if field.name not in ignore]
    lengths = ", ".join(f"octet_length({value})" for value in values)
    parts = ", ".join([f"string(array({lengths}))", *values])
    return digest(F.expr(f"concat_ws('', {parts})"))


def row_hash(names: Iterable[str]) -> Column:
    """Return a fast 64-bit hash of the named columns, for uses that tolerate rare collisions.

    Spark's hash skips nulls, so their positions are hashed as well.
    """
    columns = quote_identifiers(names)
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))


def _to_string_sql(field: StructField) -> str:
    """Return SQL that serializes a column so that distinct values yield distinct strings."""
    if isinstance(field.dataType, StringType | NumericType | BooleanType):
        return f"string({quote_identifier(field.name)})"
    return f"to_json(array({quote_identifier(field.name)}), {_LOSSLESS_JSON_OPTIONS})"
