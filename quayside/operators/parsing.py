"""Parse CSV records into columns.

The input has one record per row in the ``line`` column. Other columns are passed through. Records
are never dropped: empty, missing or unparsable cells become null, and extra cells are ignored.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayside.functions.columns import (
    quote_identifiers,
    evaluate_once,
    quote_identifier,
)
from quayside.functions.csv_text import (
    Quoting,
    field_value_sql,
    split_fields,
    strict_cast,
)
from quayside.schemas import TEXT

_HAS_ALL_FIELDS_COLUMN = "_has_all_fields"


def build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, TEXT) for name in names])


def parse_by_position(
    lines: DataFrame, layout: StructType, quoting: Quoting = Quoting.BACKSLASH
) -> DataFrame:
    """Replace each line with the columns of ``layout``, mapping fields by position."""
    cells_df = _split_cells(lines, layout, quoting)
    return cast_cells(cells_df.drop("_line", _HAS_ALL_FIELDS_COLUMN), layout)


def parse_and_validate(lines: DataFrame, layout: StructType) -> DataFrame:
    """Parse lines by position and record any validation error in ``reason``.

    'field_count' takes precedence over 'bad_value'. Invalid lines keep their text in ``raw_line``.
    """
    cells_df = _split_cells(lines, layout, Quoting.BACKSLASH)
    has_bad_value = reduce(
        or_, map(_is_unparsable, _non_string_fields(layout)), F.lit(False)
    )
    reason = F.when(~F.col(_HAS_ALL_FIELDS_COLUMN), "field_count").when(
        has_bad_value, "bad_value"
    )
    return (
        cast_cells(cells_df.withColumn("reason", reason), layout)
        .withColumn("raw_line", F.when(F.isnotnull("reason"), F.col("_line")))
        .drop("_line", _HAS_ALL_FIELDS_COLUMN)
    )


def parse_by_name(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace each line with string columns read from the field indices in ``positions``."""
    split_df = lines.withColumn("line", split_fields(F.col("line")))
    value_exprs = (
        field_value_sql(f"get(line, positions[{index}])") for index in range(len(names))
    )
    return split_df.selectExpr(
        *_passthrough_columns(split_df, ["line", "positions", *names]),
        *(
            f"{expr} AS {quote_identifier(name)}"
            for expr, name in zip(value_exprs, names)
        ),
    )


def cast_cells(cells: DataFrame, layout: StructType) -> DataFrame:
    """Cast the string columns named in ``layout`` to their declared types."""
    return cells.withColumns(
        {field.name: _cast_field(field) for field in _non_string_fields(layout)}
    )


def profile_cell_errors(lines: DataFrame, layout: StructType, by: str) -> DataFrame:
    """Count the valid, empty and unparsable cells of each non-string field, grouped by ``by``."""
    counts = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.count(_cast_field(field)).alias("n_valid"),
            (F.count("*") - F.count(quote_identifier(field.name))).alias("n_empty"),
            (F.count(quote_identifier(field.name)) - F.count(_cast_field(field))).alias(
                "n_unparsable"
            ),
        )
        for field in _non_string_fields(layout)
    ]
    cells_df = _split_cells(lines, layout, Quoting.BACKSLASH)
    return (
        cells_df.groupBy(by)
        .agg(F.array(*counts).alias("counts"))
        .select(by, F.inline("counts"))
    )


def _split_cells(lines: DataFrame, layout: StructType, quoting: Quoting) -> DataFrame:
    """Split each line into string columns and flag whether its field count matches the schema.

    ``line`` is renamed to ``_line`` to avoid colliding with the schema's column names.
    """
    lines = lines.withColumnRenamed("line", "_line")
    fields = evaluate_once(split_fields(F.col("_line"), quoting))
    value_exprs = (
        field_value_sql(f"get(_fields, {index})", quoting)
        for index in range(len(layout))
    )
    return lines.withColumn("_fields", fields).selectExpr(
        *_passthrough_columns(lines, layout.names),
        *(
            f"{expr} AS {quote_identifier(name)}"
            for expr, name in zip(value_exprs, layout.names)
        ),
        f"size(_fields) = {len(layout)} AS {_HAS_ALL_FIELDS_COLUMN}",
    )


def _passthrough_columns(
    lines: DataFrame, replaced_columns: Sequence[str]
) -> list[str]:
    """Return the input columns to keep. A CSV column replaces an input column of the same name."""
    excluded = {name.lower() for name in replaced_columns}
    return quote_identifiers(
        column for column in lines.columns if column.lower() not in excluded
    )


def _non_string_fields(layout: StructType) -> list[StructField]:
    return [field for field in layout if field.dataType != TEXT]


def _cast_field(field: StructField) -> Column:
    return strict_cast(F.col(quote_identifier(field.name)), field.dataType)


def _is_unparsable(field: StructField) -> Column:
    return F.isnotnull(quote_identifier(field.name)) & _cast_field(field).isNull()
