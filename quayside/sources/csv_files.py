"""Read CSV files with headers, ranging in size from a few bytes to terabytes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.folder import escape_glob
from quayside.functions.columns import row_hash
from quayside.functions.csv_text import (
    SPREADSHEET_RECORD_PATTERN,
    Quoting,
    first_line,
    split_records,
)
from quayside.operators import headers, parsing
from quayside.operators.ordering import running_sum
from quayside.scratch import materialize
from quayside.sources import contents
from quayside.sources.listing import find_files, match_files

# Files up to this size are read by a single task. Larger files are split across tasks if possible.
WHOLE_FILE_BYTES = 32 << 20

# Target bytes per task for large loads, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 256 << 20
_OPEN_BYTES = 32 << 10
_LARGE_LOAD_TASKS = 16

# Broadcast large-file metadata up to this size to avoid shuffling the data rows.
_MAX_BROADCAST_BYTES = 128 << 20

# File names that Spark's readers skip, decompress automatically, or are required to decompress.
HIDDEN_FROM_SPARK = r"path RLIKE r'/[_.][^/]*\z'"
_NAMED_AS_PACKED = r"path RLIKE r'(?i)\.(gz|gzip|bz2|zst|zstd)\z'"
_HADOOP_CODEC = r"path RLIKE r'\.(lz4|snappy|deflate)\z'"

# Delimiters that cannot occur within a line make the CSV reader return each line unparsed,
# while still skipping the header, blank lines and any byte-order mark.
_DATA_LINE_OPTIONS = {"header": "true", "sep": "\n", "quote": "\r"}

# Source file path of a scanned row. Spark URL-encodes the path, except for plus signs.
_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files with per-file metadata columns that are propagated to their rows.

    Each small or non-splittable file is represented by one row and read by the task holding that
    row. This scales to any number of files and attaches metadata to lines without a join. Large
    files are scanned by Spark's CSV source. The distinction is transparent to callers.
    """

    small: DataFrame
    """If there is no ``content`` column, content is read from ``path`` on demand."""
    large: DataFrame | None = None
    large_paths: Sequence[str] = ()
    n_large: int = 0
    """Row count of ``large``. Multiple rows may reference the same path."""
    min_bytes: int = 0
    """Approximate lower bound on the total text size, estimated without scanning the files."""
    spread: bool = False
    """Whether to rebalance the lines of ``small`` before parsing."""

    @classmethod
    def from_rows(cls, uploads: DataFrame, spread: bool = False) -> Self:
        """Create a file set from a table or stream with each file's full ``content`` in one row.

        The content is scanned once. Set ``spread`` if file sizes are heavily skewed.
        """
        return cls(uploads, spread=spread)

    @classmethod
    def scan(cls, spark: SparkSession, patterns: Sequence[str]) -> Self:
        """Create a file set from the files at or under glob patterns, with ``listing`` metadata."""
        return cls.fetch(materialize(match_files(spark, patterns), "inventory"))

    @classmethod
    def fetch(cls, uploads: DataFrame) -> Self:
        """Create a file set with exactly one file per inventory row.

        A file referenced by many rows is read once per row, across tasks, so hot files do not
        cause skew. Only the paths of large files are collected to the driver.
        ``uploads`` is evaluated more than once and should be materialized.

        A missing file fails the job unless ``spark.sql.files.ignoreMissingFiles`` is enabled.
        """
        if (
            uploads.sparkSession.conf.get("spark.sql.files.ignoreMissingFiles").lower()
            == "true"
        ):
            existing_paths = materialize(
                find_files(uploads).select("path").distinct(), "present"
            )
            uploads = uploads.join(existing_paths, "path", "left_semi")
        is_large_uncompressed = (
            f"size_bytes > {WHOLE_FILE_BYTES} AND NOT {_NAMED_AS_PACKED}"
        )
        is_large = (
            f"({is_large_uncompressed} OR {_HADOOP_CODEC}) AND NOT {HIDDEN_FROM_SPARK}"
        )
        flagged_df = uploads.withColumn("_large", F.expr(is_large))
        totals = _collect_size_totals(flagged_df, uploads.isLocal())
        if any(path for path, _, _ in totals):
            codec_df = contents.with_codec(flagged_df.filter("_large"))
            reclassified_df = codec_df.withColumn("_large", F.isnull("codec")).drop(
                "codec"
            )
            flagged_df = materialize(
                flagged_df.filter("NOT _large").union(reclassified_df), "inventory"
            )
            totals = _collect_size_totals(flagged_df)

        large_paths = {path for path, _, _ in totals if path}
        small_cost_bytes = sum(
            size + n_files * _OPEN_BYTES for path, n_files, size in totals if not path
        )
        return cls(
            small=_repartition_uploads(
                flagged_df.filter("NOT _large").drop("_large"), small_cost_bytes
            ),
            large=flagged_df.filter("_large").drop("_large") if large_paths else None,
            large_paths=sorted(large_paths),
            n_large=sum(n_files for path, n_files, _ in totals if path),
            min_bytes=sum(size for _, _, size in totals),
        )

    @property
    def any_split(self) -> bool:
        """Whether any file's lines may be parsed by more than one task."""
        return self.large is not None or self.spread

    def per_file(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Filter files or add metadata columns, evaluating per file rather than per line."""
        large_df = None if self.large is None else transform(self.large)
        return replace(self, small=transform(self.small), large=large_df)

    def with_header(self) -> Self:
        """Add each file's ``header_line`` (or null) without reading the rest of the file."""

        def add_header(files: DataFrame) -> DataFrame:
            content_df = (
                files if "content" in files.columns else contents.read_headers(files)
            )
            return content_df.select(
                *files.columns, first_line(F.col("content")).alias("header_line")
            )

        return self.per_file(add_header)

    def with_line_count(self) -> Self:
        """Add each file's data line count as ``data_lines``."""
        if "content" in self.small.columns:
            data_lines = F.greatest(
                F.size(split_records(F.col("content"))) - 1, F.lit(0)
            )
            return replace(
                self, small=self.small.withColumn("data_lines", data_lines.cast("long"))
            )
        large_df = self.large
        if large_df is not None:
            counts = (
                self._large_lines()
                .groupBy(F.expr(_PATH))
                .count()
                .toDF("path", "data_lines")
            )
            large_df = large_df.join(counts, "path", "left").fillna(0, "data_lines")
        return replace(self, small=contents.with_line_count(self.small), large=large_df)

    def describe(self) -> DataFrame:
        """Return one row of metadata per file."""
        small_df = self.small.drop("content")
        return small_df if self.large is None else small_df.unionByName(self.large)

    def lines(self, mark_files: bool = False) -> DataFrame:
        """Return one row per non-blank ``line``, excluding headers.

        ``mark_files`` adds at least one null-line row per file, so files without data still appear.
        """
        lines = self._small_records(Quoting.BACKSLASH, mark_files)
        if self.large is None:
            return lines
        if mark_files:
            lines = lines.unionByName(self.large, allowMissingColumns=True)
        return lines.unionByName(self._described(self._large_lines()))

    def typed(
        self, layout: StructType, quoting: Quoting = Quoting.BACKSLASH
    ) -> DataFrame:
        """Parse each record into a row, mapping fields to the ``layout`` schema by position."""
        if quoting is Quoting.BACKSLASH:
            return parsing.parse_by_position(self.lines(), layout)
        records = self._small_records(quoting)
        if self.large is not None:
            # Values may contain newlines, so one task must chunk each file before parallel parsing.
            chunks = contents.read_chunks(
                self.large.repartition(self.n_large), SPREADSHEET_RECORD_PATTERN
            )
            records = records.unionByName(
                _explode_records(chunks.hint("rebalance"), quoting)
            )
        return parsing.parse_by_position(records, layout, quoting)

    def strings(self, names: Sequence[str]) -> DataFrame:
        """Parse each data line into the string columns ``names``, using its own file's header."""

        def add_column_positions(files: DataFrame) -> DataFrame:
            return (
                files.withColumn(
                    "positions", headers.raw_header_names(F.col("header_line"))
                )
                .withColumn(
                    "positions", headers.find_name_positions(names, F.col("positions"))
                )
                .drop("header_line")
            )

        return parsing.parse_by_name(
            self.with_header().per_file(add_column_positions).lines(), names
        )

    def _small_records(self, quoting: Quoting, mark_files: bool = False) -> DataFrame:
        chunks = self.small
        if "content" not in chunks.columns:
            record_pattern = (
                SPREADSHEET_RECORD_PATTERN if quoting is Quoting.DOUBLED else None
            )
            chunks = contents.read_chunks(chunks, record_pattern)
        records = _explode_records(chunks, quoting, mark_files)
        return records.hint("rebalance") if self.spread else records

    def _large_lines(self) -> DataFrame:
        paths = [escape_glob(path) for path in self.large_paths]
        return self.small.sparkSession.read.load(
            paths, "csv", "line string", **_DATA_LINE_OPTIONS
        )

    def _described(self, scan_df: DataFrame) -> DataFrame:
        """Join file metadata onto the rows scanned from large files."""
        metadata_df = materialize(
            self.large.withColumn("_path", F.col("path")), "large"
        )
        (metadata_bytes,) = metadata_df.selectExpr(
            "nvl(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()
        if metadata_bytes <= _MAX_BROADCAST_BYTES:
            metadata_df = F.broadcast(metadata_df)
        return (
            scan_df.withColumn("_path", F.expr(_PATH))
            .join(metadata_df, "_path")
            .drop("_path")
        )


def _explode_records(
    files: DataFrame, quoting: Quoting, mark_files: bool = False
) -> DataFrame:
    """Explode ``content`` into one row per ``line``, skipping the header."""
    after_header = "slice(content, 2, size(content))"
    lines_expr = (
        f"array_append({after_header}, string(NULL))" if mark_files else after_header
    )
    split_df = files.withColumn("content", split_records(F.col("content"), quoting))
    return split_df.selectExpr("* EXCEPT (content)", f"explode({lines_expr}) AS line")


def _collect_size_totals(flagged_df: DataFrame, is_local: bool = False) -> list[Row]:
    """Collect row and byte counts by large-file path, reporting small files under a null path."""
    sizes = flagged_df.selectExpr(
        "if(_large, path, NULL) AS path", "1 AS files", "size_bytes"
    )
    return (sizes if is_local else sizes.groupBy("path").sum()).collect()


def _repartition_uploads(uploads: DataFrame, cost_bytes: int) -> DataFrame:
    """Range-partition uploads by key, based on their total read cost ``cost_bytes``.

    Each output file then covers few categories, so later scans and reloads of a category can skip
    other files, with no shuffle of the data rows. Small loads use up to one core per megabyte and
    are balanced by file count. Large loads are balanced by bytes.
    """
    n_tasks = cost_bytes // _TASK_BYTES + 1
    sort_key = "object_key" if "object_key" in uploads.columns else "path"
    if n_tasks <= _LARGE_LOAD_TASKS:
        n_partitions = min(
            uploads.sparkSession.sparkContext.defaultParallelism, cost_bytes >> 20
        )
        if n_partitions <= 1:
            return uploads.coalesce(1)
        return uploads.repartitionByRange(
            n_partitions, sort_key, *uploads.drop(sort_key).columns
        )
    cumulative_df = running_sum(
        uploads.withColumn("_tie", row_hash(uploads.columns)),
        {"_work": F.col("size_bytes") + _OPEN_BYTES},
        [sort_key, "_tie"],
    )
    partition_id = F.expr(f"int(_work div {_TASK_BYTES})")
    return cumulative_df.repartitionById(n_tasks, partition_id).drop("_tie", "_work")
