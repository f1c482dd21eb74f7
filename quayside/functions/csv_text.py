"""CSV text as column expressions: a file's records, a record's fields, a cell's value."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

_BYTE_ORDER_MARK = "\ufeff"

# What a cell must look like, untrimmed, to count as a value of a kind of type.
_VALUE_PATTERNS = {
    IntegralType: r"[+-]?[0-9]+",
    FractionalType: r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    BooleanType: r"(?i:true|false)",
}


class Quoting(Enum):
    """How a file writes a quote inside a quoted field. The value is the escape character."""

    BACKSLASH = "\\"
    """Exports: ``\\"`` is a quote, and every line break ends a record."""

    DOUBLED = '"'
    """Spreadsheets: ``""`` is a quote, and line breaks inside quotes belong to the value."""


# A quoted field from its opening quote up to, but without, its closing one. The quantifiers are
# possessive so that a field of any length is matched without recursion.
_QUOTED_FIELD_PATTERNS = {
    Quoting.BACKSLASH: r'"(?:[^"\\]++|\\(?s:.)?+)*+',
    Quoting.DOUBLED: r'"(?:[^"]++|"")*+',
}
_SPREADSHEET_FIELD_PATTERN = (
    rf"(?:{_QUOTED_FIELD_PATTERNS[Quoting.DOUBLED]})?+[^,\r\n]*+"
)
SPREADSHEET_RECORD_PATTERN = (
    rf"(?=[^\r\n]){_SPREADSHEET_FIELD_PATTERN}(?:,{_SPREADSHEET_FIELD_PATTERN})*+"
)


def is_blank(line: Column) -> Column:
    """Whether a line holds nothing but spaces and control characters."""
    # The first byte settles nearly every line, which spares it the regular expression.
    return (line < "!") & ~line.rlike(r"[^\x00-\x20]")


def split_records(content: Column, quoting: Quoting = Quoting.BACKSLASH) -> Column:
    """A file's records, header first, without line endings or a byte-order mark."""
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    if quoting is Quoting.DOUBLED:
        return F.regexp_extract_all(text, F.lit(SPREADSHEET_RECORD_PATTERN), 0)
    lines = F.when(content.contains("\r"), F.split(text, "[\r\n]")).otherwise(
        F.split(text, "\n")
    )
    return F.filter(lines, lambda line: ~is_blank(line))


def first_line(content: Column) -> Column:
    """A file's first non-blank line, found without splitting the rest; null if it has none."""
    pattern = rf"\A{_BYTE_ORDER_MARK}?+(?:[\x00-\x20]*[\r\n])?+([^\r\n]*+)"
    line = F.regexp_extract(content, pattern, 1)
    return F.when(~is_blank(line), line)


def split_fields(record: Column, quoting: Quoting = Quoting.BACKSLASH) -> Column:
    """All fields of a record, however many. Pass each to ``field_value`` to unquote it."""
    pattern = rf",({_QUOTED_FIELD_PATTERNS[quoting]}|[^,]*+)[^,]*+"
    with_quotes = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(pattern), 1)
    return F.when(record.contains('"'), with_quotes).otherwise(F.split(record, ","))


def field_value_sql(field: str, quoting: Quoting = Quoting.BACKSLASH) -> str:
    """SQL for the text of an element of ``split_fields``, untrimmed; null if it is empty.

    As text, the columns of a whole layout reach the JVM in one call.
    """
    unquoted = f"""replace(substr({field}, 2), r'{quoting.value}"', '"')"""
    return f"""CASE WHEN {field} IN ('', '"') THEN NULL
        WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def field_value(field: Column, quoting: Quoting = Quoting.BACKSLASH) -> Column:
    """``field_value_sql`` for a column."""
    unquoted = F.replace(
        F.substr(field, F.lit(2)), F.lit(f'{quoting.value}"'), F.lit('"')
    )
    return (
        F.when(field.isin("", '"'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_header_names(header_line: Column) -> Column:
    """The names in a header, unquoted, with null for an empty one."""
    return F.transform(split_fields(header_line), lambda field: field_value(field))


def strict_cast(cell: Column, data_type: DataType) -> Column:
    """A text cell as a value of ``data_type``; null if it is not one.

    Stricter than a cast, which would trim " 41" and take "yes" or "1" for true.
    """
    if isinstance(data_type, StringType):
        return cell
    value = cell.try_cast(data_type)
    for kind, pattern in _VALUE_PATTERNS.items():
        if isinstance(data_type, kind):
            return F.when(cell.rlike(rf"\A{pattern}\z"), value)
    return value


def column_name(name: Column, position: Column) -> Column:
    """A header's name, or ``_c<position>`` in place of an empty one."""
    return F.coalesce(name, F.concat(F.lit("_c"), position.cast("string")))


def clean_name(name: Column) -> Column:
    """A name without outer spaces and quotes, and with ``_`` for each space and parenthesis."""
    return F.translate(F.btrim(name, F.lit(' "')), " ()", "___")
