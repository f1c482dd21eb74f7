"""Quayside ingests incoming CSV files into Parquet tables with Spark and maintains those tables.

This module exports the most commonly used APIs. The remaining jobs are in ``quayside.plans`` and
``quayside.streaming``, and their underlying operators are in ``quayside.operators``.
"""

from quayside.functions.csv_text import Quoting
from quayside.operators.columns import SchemaMismatch
from quayside.plans.loads import ingest_files, ingest_new_rows, ingest_pending
from quayside.plans.maintenance import compact_table, restore_snapshot, snapshot_table
from quayside.plans.previews import find_new_rows
from quayside.plans.triggered import handle_upload_event, run_job
from quayside.session import apply_defaults, build_session
from quayside.sources.landing import Buckets, VersionedFolder
from quayside.sources.readers import read_csv_inferred, read_csv_strings, read_csv_typed
from quayside.sources.table import append_or_create, overwrite_table, read_table
from quayside.streaming.loads import ingest_stream

__all__ = [
    "Buckets",
    "Quoting",
    "SchemaMismatch",
    "VersionedFolder",
    "append_or_create",
    "apply_defaults",
    "build_session",
    "compact_table",
    "find_new_rows",
    "handle_upload_event",
    "ingest_files",
    "ingest_new_rows",
    "ingest_pending",
    "ingest_stream",
    "overwrite_table",
    "read_table",
    "restore_snapshot",
    "run_job",
    "snapshot_table",
]
