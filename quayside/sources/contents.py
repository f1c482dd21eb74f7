"""Read the files listed in a ``path`` column inside Spark tasks, in bounded chunks.

Compression is detected from magic bytes, not the file extension. A corrupt compressed file is read
up to the last complete chunk before the error and does not affect other files. A warning with its
path is logged, and ``with_decompression_error`` identifies all such files.
"""

import hashlib
import logging
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam, SparkContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from quayside.sources.store import Batches, FileSystemCache

# Pickle this module's task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_PIECE_BYTES = 4 << 20
_HEADER_BYTES = 8 << 10

# Magic bytes of each compression format, keyed by Arrow codec name.
_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "bz2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
}

# Arrow error message prefixes that indicate corrupt data rather than a storage failure.
_DAMAGE = re.compile("Truncated compressed|zlib |bz2 |ZSTD ")

_LEADING_BLANKS = rb"(?:%b)?+[\x00-\x20]*+" % BOM_UTF8
_THROUGH_HEADER = re.compile(_LEADING_BLANKS + rb"[^\r\n]++[\r\n]")
_WHOLE_LINES = re.compile(_LEADING_BLANKS + rb"(?s:.+)[\r\n]")
_NON_BLANK_LINE = re.compile(rb"([^\x00-\x20])[^\r\n]*+")


def read_chunks(files: DataFrame, record_regex: str | None = None) -> DataFrame:
    """Split files with headers into ``content`` chunks of a few megabytes, one row per chunk.

    Chunks end at a line boundary, or after a match of ``record_regex`` if given. Chunks after the
    first start with a placeholder header, so all can be parsed the same way.
    """
    whole = _WHOLE_LINES
    if record_regex is not None:
        whole = re.compile(
            rb"(?:%b)?+(?:[\r\n]*+%b[\r\n])++" % (BOM_UTF8, record_regex.encode())
        )
    return _with_text(files, partial(_iter_chunks, whole=whole))


def read_headers(files: DataFrame) -> DataFrame:
    """Read each file through the end of its header into ``content``, skipping the rest."""
    return _with_text(files, _read_header)


def read_whole_files(files: DataFrame) -> DataFrame:
    """Read each entire file into ``content``, for formats that are not splittable."""
    return _with_text(files, lambda file: [b"".join(_iter_blocks(file, _PIECE_BYTES))])


def hash_files(files: DataFrame) -> DataFrame:
    """Add the SHA-256 digest of each file's raw bytes as ``content``."""

    def compute_digest(file: pa.NativeFile) -> list[bytes]:
        return [hashlib.file_digest(file, "sha256").hexdigest().encode()]

    return _with_text(files, compute_digest)


def with_line_count(files: DataFrame) -> DataFrame:
    """Add ``data_lines``, the number of non-blank lines after each file's header."""
    return _with_file_values(
        files, "data_lines", pa.int64(), _count_lines, lambda error: 0
    )


def with_codec(files: DataFrame) -> DataFrame:
    """Add each file's compression ``codec``, or null if it is uncompressed."""
    return _with_file_values(
        files, "codec", pa.string(), lambda file: [_codec(file)], str
    )


def with_decompression_error(files: DataFrame) -> DataFrame:
    """Add each file's decompression error message as ``damage``, or null if there is none."""
    return _with_file_values(files, "damage", pa.string(), _check_decompression, str)


def _with_text(
    files: DataFrame, reader: Callable[[pa.NativeFile], Iterable[bytes]]
) -> DataFrame:
    binary_df = _with_file_values(
        files, "content", pa.binary(), reader, lambda error: b""
    )
    return binary_df.withColumn("content", F.expr("string(content)"))


def _with_file_values(
    files: DataFrame,
    name: str,
    kind: pa.DataType,
    reader: Callable[[pa.NativeFile], Iterable],
    on_corrupt: Callable[[OSError], object],
) -> DataFrame:
    """Emit each row once per value ``reader`` yields for its file, adding it as column ``name``."""
    warnings = _create_warning_accumulator(files.sparkSession.sparkContext)

    def read_values(uri: str, fs_cache: FileSystemCache) -> Iterator:
        file_system, path = fs_cache.locate(uri)
        with file_system.open_input_file(path) as file:
            try:
                yield from reader(file)
            except OSError as error:
                if not _DAMAGE.match(str(error)):
                    raise
                warnings.add([f"{uri} cannot be unpacked: {error}"])
                yield on_corrupt(error)

    def add_values(batches: Batches, fs_cache: FileSystemCache) -> Batches:
        for batch in batches:
            row_indices, values, buffered_bytes = [], [], 0
            for row_index, uri in enumerate(batch["path"].to_pylist()):
                for value in read_values(uri, fs_cache):
                    row_indices.append(row_index)
                    values.append(value)
                    if (
                        buffered_bytes := buffered_bytes + sys.getsizeof(value)
                    ) >= _PIECE_BYTES:
                        yield batch.take(row_indices).append_column(
                            name, pa.array(values, kind)
                        )
                        row_indices, values, buffered_bytes = [], [], 0
            if row_indices:
                yield batch.take(row_indices).append_column(
                    name, pa.array(values, kind)
                )

    schema = StructType([*files.schema, StructField(name, from_arrow_type(kind))])
    return FileSystemCache.map(files, add_values, schema)


class _LoggingAccumulatorParam(AccumulatorParam):
    """Forwards task warnings to the driver log."""

    def zero(self, value: list[str] | None) -> list[str]:
        return []

    def addInPlace(
        self, acc: list[str] | None, new_warnings: list[str]
    ) -> list[str] | None:
        for warning in new_warnings:
            log.warning(warning)
        return None if acc is None else acc + new_warnings


@cache
def _create_warning_accumulator(context: SparkContext) -> Accumulator:
    return context.accumulator(None, _LoggingAccumulatorParam())


def _codec(file: pa.NativeFile) -> str | None:
    magic = file.read_at(10, 0)
    return next(
        (codec for codec, pattern in _SIGNATURES.items() if re.match(pattern, magic)),
        None,
    )


def _iter_blocks(file: pa.NativeFile, size: int) -> Iterator[bytes]:
    codec = _codec(file)
    file.seek(0)
    if codec is None:
        return iter(partial(file.read, min(size, file.size())), b"")
    return iter(partial(pa.CompressedInputStream(file, codec).read, size), b"")


def _iter_chunks(file: pa.NativeFile, whole: re.Pattern[bytes]) -> Iterator[bytes]:
    buffer, scan_threshold = bytearray(), _PIECE_BYTES
    for block in _iter_blocks(file, _PIECE_BYTES):
        buffer += block
        if len(buffer) >= scan_threshold:
            if match := whole.match(buffer):
                yield bytes(match[0])
                buffer = bytearray(b"header\n") + buffer[match.end() :]
            # Rescan only after the buffer doubles, to keep matching linear for very long records.
            scan_threshold = max(_PIECE_BYTES, 2 * len(buffer))
    yield bytes(buffer)


def _read_header(file: pa.NativeFile) -> list[bytes]:
    buffer, scan_threshold = bytearray(), 0
    for block in _iter_blocks(file, _HEADER_BYTES):
        buffer += block
        if len(buffer) >= scan_threshold:
            if match := _THROUGH_HEADER.match(buffer):
                return [bytes(match[0])]
            scan_threshold = 2 * len(buffer)
    return [bytes(buffer)]


def _count_lines(file: pa.NativeFile) -> list[int]:
    chunks = (
        chunk.removeprefix(BOM_UTF8) for chunk in _iter_chunks(file, _WHOLE_LINES)
    )
    return [sum(len(_NON_BLANK_LINE.findall(chunk)[1:]) for chunk in chunks)]


def _check_decompression(file: pa.NativeFile) -> list[None]:
    if _codec(file):
        for _ in _iter_blocks(file, _PIECE_BYTES):
            pass
    return [None]
