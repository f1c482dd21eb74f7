"""Read CSV files with headers using an explicit, all-string or inferred schema.

A ``source`` is a landing area, or one or more paths or glob patterns. All files are read regardless
of name. ``keep`` lists file metadata columns, such as ``path``, to prepend to the output columns.

For other CSV dialects, pass Spark CSV reader ``options`` such as ``sep`` or ``encoding``. Spark's
reader then determines the values, column names and inferred types. It ignores file names that start
with ``_`` or ``.``, so such files raise ``ValueError`` instead of being silently skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.csv_text import Quoting
from quayside.operators.columns import select_columns
from quayside.operators.headers import get_common_header
from quayside.operators.inference import infer_columns, build_inferred_schema
from quayside.operators.parsing import build_string_schema, cast_cells
from quayside.sources.csv_files import HIDDEN_FROM_SPARK, CsvFiles
from quayside.sources.landing import Landing
from quayside.sources.listing import match_files

Source = Landing | str | list[str]


def read_csv_typed(
    spark: SparkSession,
    source: Source,
    layout: StructType,
    quoting: Quoting = Quoting.BACKSLASH,
    keep: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read CSVs with an explicit schema, ignoring their headers. Invalid values become null."""
    if options:
        reader_options = {
            "escape": quoting.value,
            "multiLine": quoting is Quoting.DOUBLED,
            **options,
        }
        raw_df = _read_dialect(
            spark, source, keep, build_string_schema(layout.names), reader_options
        )
        return cast_cells(raw_df, layout)
    return select_columns(
        _resolve_csv_files(spark, source).typed(layout, quoting), [*keep, *layout.names]
    )


def read_csv_strings(
    spark: SparkSession,
    source: Source,
    names: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read CSVs as strings, resolving columns by name against each file's header.

    If ``names`` is omitted, all columns are returned. In that case, or when ``options`` are given,
    all files must have the same header.
    """
    if options:
        df = _read_dialect(spark, source, keep, None, options)
        return select_columns(df, names or df.columns)
    files = _resolve_csv_files(spark, source)
    if names is not None:
        return select_columns(files.strings(names), [*keep, *names])
    _, names = get_common_header(files.with_header().describe())
    return select_columns(files.typed(build_string_schema(names)), [*keep, *names])


def read_csv_inferred(spark: SparkSession, source: Source, **options: str) -> DataFrame:
    """Read CSVs with a common header, inferring each column's type from all its values."""
    if options:
        return read_csv_strings(spark, source, inferSchema="true", **options)
    files = _resolve_csv_files(spark, source)
    files_with_header = files.with_header()
    header_line, _ = get_common_header(files_with_header.describe())
    schema = build_inferred_schema(
        infer_columns(files_with_header.lines(mark_files=True)), header_line
    )
    return select_columns(files.typed(schema), schema.names)


def _resolve_csv_files(spark: SparkSession, source: Source) -> CsvFiles:
    if isinstance(source, Landing):
        return source.files()
    return CsvFiles.scan(spark, [source] if isinstance(source, str) else source)


def _read_dialect(
    spark: SparkSession,
    source: Source,
    keep: Sequence[str],
    schema: StructType | None,
    options: dict[str, str | bool],
) -> DataFrame:
    if isinstance(source, Landing) or keep:
        raise ValueError("options go only with paths, and not with keep")
    patterns = [source] if isinstance(source, str) else source
    hidden_file = (
        match_files(spark, patterns)
        .filter(f"size_bytes > 0 AND {HIDDEN_FROM_SPARK}")
        .first()
    )
    if hidden_file:
        raise ValueError(f"Spark's CSV reader would pass over {hidden_file.path}")
    reader = spark.read.options(header=True, recursiveFileLookup=True)
    return reader.load(patterns, "csv", schema, **options)
