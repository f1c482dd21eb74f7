"""DataFrame helpers that safely handle arbitrary input column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifier

_MAX_ID = 2**63 - 1


def column(name: str) -> Column:
    return F.col(quote_identifier(name))


def id_rank(name: str) -> Column:
    """Convert an integer id to a non-null sort and join key, with null ids sorting last."""
    return F.coalesce(column(name).cast("bigint"), F.lit(_MAX_ID))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, added_columns: Sequence[str] = ()) -> DataFrame:
    """Undo ``pack_row``. The ``added_columns`` replace columns of the same name or are appended."""
    columns_by_name = {
        name.lower(): F.col(f"row.{quote_identifier(name)}")
        for name in df.select("row.*").columns
    }
    columns_by_name |= {name.lower(): column(name) for name in added_columns}
    return df.select(*columns_by_name.values())


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    flattened_df = df.select(pack_row(), struct_col.alias("fields")).select(
        "row", "fields.*"
    )
    return unpack_row(flattened_df, flattened_df.columns[1:])
