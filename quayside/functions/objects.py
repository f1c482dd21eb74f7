"""Column expressions for parsing object store keys and event notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STORE = "s3a://"


def key_category(key: Column) -> Column:
    """Return the prefix before the first underscore, folders included, or the whole key if none."""
    return F.substring_index(key, "_", 1)


def object_uri(bucket: Column, key: Column, store: str = DEFAULT_STORE) -> Column:
    """Build an object's URI using the key as is; null if the bucket or key is null."""
    return F.concat(F.lit(store), bucket, F.lit("/"), key)


def decoded_key(key: Column) -> Column:
    """URL-decode a key, leaving it unchanged if the encoding is invalid."""
    return F.coalesce(F.try_url_decode(key), key)


def is_creation(event_name: Column) -> Column:
    return event_name.startswith("ObjectCreated:")


def is_delete_event(event_name: Column) -> Column:
    return event_name.startswith("ObjectRemoved:")


def event_instant(event_time: Column) -> Column:
    """Parse a timestamp formatted like ``2024-06-01T00:30:31.350Z``; null for anything else."""
    well_formed = event_time.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z")
    return F.when(well_formed, event_time.try_cast("timestamp"))


def sequence_number(sequencer: Column) -> Column:
    """Build a key that sorts hex strings of any length numerically; null for non-hex input."""
    digits = F.upper(F.ltrim(sequencer, F.lit("0")))
    sort_key = F.struct(F.length(digits).alias("length"), digits.alias("digits"))
    return F.when(sequencer.rlike(r"\A[0-9A-Fa-f]+\z"), sort_key)
