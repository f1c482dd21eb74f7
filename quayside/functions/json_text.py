"""Strict JSON parsing: a document is accepted only if the entire string is valid."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quayside.schemas import LONG, TEXT, build_schema

_ENVELOPE_SCHEMA = build_schema(
    documents=ArrayType(build_schema()), digest=LONG, error=TEXT
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def is_json_object(text: Column) -> Column:
    """Return whether a string is exactly one JSON object. Never null.

    ``from_json`` alone partially parses truncated documents and ignores trailing content. The input
    is therefore wrapped in an envelope whose next field is only parsed if the input ends properly.
    That field is a hash of the input, so the input cannot spoof it.
    """
    digest = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"documents":['),
        text,
        F.lit('],"digest":'),
        digest.cast("string"),
        F.lit("}"),
    )
    expected = F.struct(
        F.array(F.struct()).alias("documents"),
        digest.alias("digest"),
        F.lit(None).cast(TEXT).alias("error"),
    )
    return F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS).eqNullSafe(
        expected
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the fields in ``schema``; null unless the entire string is one valid JSON object."""
    return F.when(is_json_object(text), F.from_json(text, schema))
