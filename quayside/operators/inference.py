"""Schema inference for CSV files.

Files with an identical ``header_line`` form one data set. Profiling and casting take one pass each,
regardless of the number of data sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from quayside.functions.csv_text import (
    column_name,
    field_value,
    split_fields,
    strict_cast,
)
from quayside.operators.headers import disambiguate_names
from quayside.schemas import TEXT
from quayside.scratch import materialize

# Candidate column types, in order of precedence.
TYPES = {
    "integer": LongType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
    "text": TEXT,
}

# Broadcast threshold for the combined size of headers and type names.
_MAX_BROADCAST_BYTES = 8 << 20


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return one row per data set and column, with the first type that fits all of its values.

    ``lines`` must include one row per file with a null ``line``, representing the header.
    """
    header_fields = split_fields(F.col("header_line"))
    empty_fields = F.array_repeat(F.lit(""), F.size(header_fields))
    fields = F.coalesce(split_fields(F.col("line")), empty_fields)
    cells_df = lines.select(
        "header_line",
        F.isnull("line").alias("in_header"),
        F.posexplode(fields).alias("field_index", "cell"),
    ).withColumn("cell", field_value(F.col("cell")))

    counts_df = cells_df.groupBy("header_line", "field_index").agg(
        F.bool_or("in_header").alias("in_header"),
        *(
            F.count(strict_cast(F.col("cell"), dtype)).alias(name)
            for name, dtype in TYPES.items()
        ),
    )
    n_values = F.col("text")
    matching_types = (
        F.when((F.col(name) == n_values) & (n_values > 0), name) for name in TYPES
    )
    name = field_value(F.get(header_fields, "field_index"))
    return counts_df.filter("in_header").select(
        "header_line",
        "field_index",
        column_name(name, F.col("field_index")).alias("column_name"),
        F.coalesce(*matching_types, F.lit("text")).alias("inferred_type"),
        n_values.alias("n_values"),
    )


def build_inferred_schema(profile: DataFrame, header_line: str) -> StructType:
    """Build the schema of one data set from the output of ``infer_columns``."""
    header_profile_df = profile.filter(F.col("header_line") == header_line)
    columns = sorted(
        header_profile_df.select(
            "field_index", "column_name", "inferred_type"
        ).collect()
    )
    if not columns:
        raise KeyError(f"no data set has the header {header_line!r}")
    names = disambiguate_names([column.column_name for column in columns])
    dtypes = (TYPES[column.inferred_type] for column in columns)
    return StructType([StructField(name, dtype) for name, dtype in zip(names, dtypes)])


def cast_data_sets(lines: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast all data sets into a common schema: ``header_line`` and an array of ``cells``.

    Each cell is a struct with one field per entry in ``TYPES``. Only the field for the column's
    inferred type is populated.
    """
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("field_index", "inferred_type"))
    )
    types_df = profile.groupBy("header_line").agg(
        sorted_fields["inferred_type"].alias("types")
    )
    (size_bytes,) = types_df.agg(
        F.sum(F.octet_length(F.concat_ws(",", "header_line", "types")))
    ).first()
    if (size_bytes or 0) <= _MAX_BROADCAST_BYTES:
        joined_df = lines.join(F.broadcast(types_df), "header_line", "left")
    else:
        # Joining against a plain scan lets Spark split the skewed partition of a dominant header.
        joined_df = lines.join(materialize(types_df, "types"), "header_line", "left")

    def cast_cell(inferred_type: Column, text: Column) -> Column:
        return F.struct(
            *(
                F.when(inferred_type == name, text.cast(dtype)).alias(name)
                for name, dtype in TYPES.items()
            )
        )

    fields = F.slice(split_fields(F.col("line")), 1, F.size("types"))
    values = F.transform(fields, lambda field: field_value(field))
    return joined_df.select(
        "header_line", F.zip_with("types", values, cast_cell).alias("cells")
    )


def select_data_set(rows: DataFrame, profile: DataFrame, header_line: str) -> DataFrame:
    """Select one data set from the output of ``cast_data_sets`` as top-level typed columns."""
    type_names = {dtype: name for name, dtype in TYPES.items()}
    columns = [
        F.col("cells")[position][type_names[field.dataType]].alias(field.name)
        for position, field in enumerate(build_inferred_schema(profile, header_line))
    ]
    return rows.filter(F.col("header_line") == header_line).select(columns)
