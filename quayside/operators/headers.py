"""CSV header parsing and validation. The input has one row per file, with its ``header_line``."""

import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import evaluate_once
from quayside.functions.csv_text import clean_name, column_name, parse_header_names
from quayside.schemas import INDEX_COLUMN


def raw_header_names(header_line: Column) -> Column:
    """Return the raw header names, replacing empty ones with ``_c<position>``."""
    return F.transform(parse_header_names(header_line), column_name)


def clean_header_names(header_line: Column, index_name: str) -> Column:
    """Return header names sanitized for storage, using ``index_name`` if the first is empty."""

    def sanitize_name(name: Column, position: Column) -> Column:
        return F.coalesce(
            clean_name(name), F.when(position == 0, index_name), F.lit("")
        )

    return F.transform(parse_header_names(header_line), sanitize_name)


def storage_header_names(header_line: Column, index_name: str) -> Column:
    """Sanitize names, using ``_c<position>`` for any left empty and ``index_name`` for ``_c0``."""

    def to_storage_name(raw_name: Column, position: Column) -> Column:
        name = column_name(
            F.when(clean_name(raw_name) != "", clean_name(raw_name)), position
        )
        return F.when(name == INDEX_COLUMN, index_name).otherwise(name)

    return F.transform(parse_header_names(header_line), to_storage_name)


def find_colliding_names(names: Column) -> Column:
    """Return the names that occur more than once, ignoring ASCII case."""

    def has_collision(name: Column) -> Column:
        return (
            F.size(F.filter(names, lambda other: _fold_case(other) == _fold_case(name)))
            > 1
        )

    return F.filter(names, has_collision)


def find_name_positions(expected: Sequence[str], names: Column) -> Column:
    """Return the first zero-based index of each expected name in ``names``, or -1 if absent."""
    return F.array(
        *((F.array_position(names, name) - 1).cast("int") for name in expected)
    )


def has_same_names(expected: Sequence[str], names: Column) -> Column:
    """Check whether ``names`` matches ``expected`` exactly, ignoring order."""
    return F.sort_array(names) == F.lit(sorted(expected))


def check_headers(files: DataFrame, layout: StructType) -> DataFrame:
    """Validate headers against a schema, adding ``status`` and the field count ``header_fields``.

    The status is 'empty' for a missing header, 'loaded' for an exact match, 'reordered' for the
    same names in a different order, and 'mismatch' otherwise. The index column is expected to have
    an empty name.
    """
    expected = ["" if name == INDEX_COLUMN else name for name in layout.names]
    actual = F.transform(
        parse_header_names(F.col("header_line")), lambda name: F.ifnull(name, F.lit(""))
    )
    names = F.col("_names")
    status = (
        F.when(names.isNull(), "empty")
        .when(names == F.lit(expected), "loaded")
        .when(has_same_names(expected, names), "reordered")
        .otherwise("mismatch")
    )
    return (
        files.withColumn("_names", evaluate_once(actual))
        .withColumns(
            {"status": status, "header_fields": F.zeroifnull(F.array_size(names))}
        )
        .drop("_names")
    )


def header_drift_report(files: DataFrame, layout: StructType) -> DataFrame:
    """Report schema drift, file and row counts, and landing times for each distinct header.

    ``misplaced_names`` are present in the header, but not where a positional load expects them.
    """
    header_stats_df = (
        files.filter("header_line IS NOT NULL")
        .groupBy("header_line")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("data_lines").alias("n_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    expected = F.lit(layout.names)
    names = F.col("names")
    mismatched = F.filter(
        expected, lambda name, position: ~F.equal_null(F.get(names, position), name)
    )
    differences = {
        "missing_names": F.array_except(expected, names),
        "misplaced_names": F.array_intersect(mismatched, names),
        "unknown_names": F.array_except(names, expected),
    }
    return (
        header_stats_df.withColumn("names", raw_header_names(F.col("header_line")))
        .withColumns(
            {
                drift_type: F.array_join(diff, ",")
                for drift_type, diff in differences.items()
            }
        )
        .drop("names")
    )


def sanitize_headers(files: DataFrame) -> DataFrame:
    """Return one row per ``file_id`` and header field, with its raw and sanitized names.

    ``collides`` flags names that would be ambiguous in a table after sanitization.
    """
    fields_df = files.select(
        "file_id",
        F.posexplode(raw_header_names(F.col("header_line"))).alias(
            "field_index", "raw_name"
        ),
    ).withColumn("clean_name", clean_name(F.col("raw_name")))
    name_count = F.count("*").over(
        Window.partitionBy("file_id", _fold_case(F.col("clean_name")))
    )
    return fields_df.withColumn("collides", name_count > 1)


def get_common_header(files: DataFrame) -> tuple[str, list[str]]:
    """Return the header shared by all files and its disambiguated column names."""
    headers = (
        files.select("header_line")
        .dropna()
        .distinct()
        .withColumn("names", raw_header_names(F.col("header_line")))
        .take(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"expected one shared header, found {[row.header_line for row in headers]}"
        )
    return headers[0].header_line, disambiguate_names(headers[0].names)


def disambiguate_names(names: Sequence[str]) -> list[str]:
    """Make names unique by suffixing case-insensitive duplicates with their position."""
    name_counts = Counter(name.lower() for name in names)
    suffixed = [
        f"{name}{index}" if name_counts[name.lower()] > 1 else name
        for index, name in enumerate(names)
    ]
    return suffixed if len(name_counts) == len(names) else disambiguate_names(suffixed)


def _fold_case(name: Column) -> Column:
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
