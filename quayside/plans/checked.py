"""Validated loads that reject malformed input, which a plain load would store as nulls.

Each job commits its report before its data, so no row is ever stored without its report. Rerunning
an interrupted job with the same ``load_id`` completes the remaining writes.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.columns import LoadTime, stamp_ingest_time, tag_category
from quayside.operators.headers import (
    check_headers,
    raw_header_names,
    find_name_positions,
)
from quayside.operators.parsing import parse_and_validate, parse_by_name, cast_cells
from quayside.plans.batch import (
    select_stored_columns,
    parse_with_load_time,
    get_stored_schema,
    build_upload_ledger_entries,
)
from quayside.schemas import ARTIST_CSV_SCHEMA, LOAD_TIME_COLUMN, UPLOAD_ID_COLUMNS
from quayside.scratch import materialize, scratch_scope
from quayside.sources.csv_files import CsvFiles
from quayside.sources.landing import Landing
from quayside.sources.table import LoadResult, append_or_create

log = logging.getLogger(__name__)

# Files with malformed lines are tracked in this many hash slots, which bounds the collected list.
_FILE_SLOTS = 1 << 16


@scratch_scope()
def ingest_header_checked(
    landing: Landing,
    table: str,
    report: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: LoadTime = None,
    load_id: str | None = None,
) -> LoadResult:
    """Load the uploads whose header matches ``layout``, and reject the others entirely.

    Every upload is recorded in the table at ``report``, where ``status`` gives any rejection reason.
    """
    file_metadata = landing.files().with_header().with_line_count().describe()
    header_checks = materialize(
        check_headers(file_metadata, layout).drop("header_line"), "headers"
    )
    rows_loaded = "if(status = 'loaded', data_lines, 0) AS rows_loaded"
    report_rows = header_checks.selectExpr(
        *UPLOAD_ID_COLUMNS, "status", "header_fields", "data_lines", rows_loaded
    )
    append_or_create(report_rows, report, load_id)
    batch = parse_with_load_time(
        CsvFiles.fetch(header_checks.filter("status = 'loaded'")), at, layout
    )
    return append_or_create(
        batch, table, load_id, build_upload_ledger_entries(header_checks)
    )


@scratch_scope()
def ingest_by_header_name(
    landing: Landing,
    table: str,
    refused: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: LoadTime = None,
    load_id: str | None = None,
) -> LoadResult:
    """Load uploads, mapping columns by header name rather than by position.

    Reordered or extra columns are tolerated. An upload whose header lacks a stored column is
    rejected and recorded in the table at ``refused``, with its ``missing_names``.
    """
    stored_schema = get_stored_schema(layout)
    header_names = F.col("names")
    header_mappings = materialize(
        landing.files()
        .with_header()
        .describe()
        .withColumn(
            "names", F.coalesce(raw_header_names(F.col("header_line")), F.array())
        )
        .withColumn("positions", find_name_positions(stored_schema.names, header_names))
        .withColumn(
            "missing_names", F.array_except(F.lit(stored_schema.names), header_names)
        )
        .drop("header_line", "names"),
        "headers",
    )
    rejected = header_mappings.filter("size(missing_names) > 0").select(
        *UPLOAD_ID_COLUMNS, "missing_names"
    )
    report_result = append_or_create(rejected, refused, load_id)
    log.info("%d uploads lack a column; see %s", report_result.rows_added, refused)

    accepted = stamp_ingest_time(
        tag_category(header_mappings.filter("size(missing_names) = 0")), at
    )
    rows = cast_cells(
        parse_by_name(CsvFiles.fetch(accepted).lines(), stored_schema.names),
        stored_schema,
    )
    batch = select_stored_columns(rows, layout, [LOAD_TIME_COLUMN])
    return append_or_create(
        batch, table, load_id, build_upload_ledger_entries(header_mappings)
    )


@scratch_scope()
def ingest_with_quarantine(
    landing: Landing,
    table: str,
    quarantine: str,
    *,
    layout: StructType = ARTIST_CSV_SCHEMA,
    at: datetime | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Load the valid lines, and append malformed lines to the table at ``quarantine``.

    Quarantined rows keep their parseable fields, a ``reason``, their ``file_id`` and their
    ``raw_line``. Every row is written once. The pass that writes the valid rows also records which
    files contain malformed lines, and only those files are read again.
    """
    uploads = landing.uploads()
    observation = Observation()
    slot = F.pmod(F.xxhash64("path"), F.lit(_FILE_SLOTS))

    def read_and_validate(selected_uploads: DataFrame) -> DataFrame:
        files = CsvFiles.fetch(tag_category(selected_uploads.withColumn("_slot", slot)))
        return parse_and_validate(files.lines(), layout)

    def write_quarantine() -> None:
        slots = ", ".join(map(str, [-1, *observation.get["slots"]]))
        reparsed = read_and_validate(
            uploads.withColumn("_slot", slot).filter(f"_slot IN ({slots})")
        )
        candidates = select_stored_columns(
            reparsed, layout, ["reason", "file_id", "raw_line"]
        )
        result = append_or_create(
            candidates.filter("reason IS NOT NULL"), quarantine, load_id
        )
        log.info(
            "%d malformed lines were set aside in %s", result.rows_added, quarantine
        )

    malformed_slots = F.expr("collect_set(nvl2(reason, _slot, NULL)) AS slots")
    valid_rows = (
        read_and_validate(uploads)
        .observe(observation, malformed_slots)
        .filter("reason IS NULL")
    )
    batch = stamp_ingest_time(select_stored_columns(valid_rows, layout), at)
    return append_or_create(
        batch,
        table,
        load_id,
        build_upload_ledger_entries(uploads),
        before_publish=write_quarantine,
    )
