"""Crash-safe commits to a Parquet folder, without data loss or duplication.

Spark's overwrite mode deletes the old files before writing the new ones. This module instead
stages new files under ``_quayside``, which readers ignore, then saves and applies a manifest of
pending renames. If a job fails before the manifest is saved, the table is unchanged; if it fails
afterwards, the commit is completed the next time the table is opened. The completed manifest
serves as the commit marker used to detect retries of the same load.

Replaced files are archived in ``_quayside/replaced``, never deleted, so changes can be rolled back.
"""

import json
from collections.abc import Callable, Collection, Mapping
from time import time_ns
from typing import Self
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.folder import Folder, ManagedFolder
from quayside.sources.store import copy_files, move_files

LEDGERS = "_quayside/ledgers"
REPLACED = "_quayside/replaced"
_STAGING = "_quayside/staging"
_PENDING = "_quayside/pending"
_DONE = "_quayside/done"

_RECEIPT_PREFIX = "load-"

# Object stores implement renames as copies, so large commits distribute them across tasks.
_MAX_DIRECT_RENAMES = 1_000


class TableTransaction:
    """File additions and removals, committed together when the ``with`` block exits cleanly."""

    def __init__(self, table: Folder, load_id: str | None = None):
        self._table = table
        self._staging = ManagedFolder(table.spark, table.child(_STAGING), "write")
        self._receipt = _receipt(self._staging.name if load_id is None else load_id)
        self._added: dict[str, str] = {}
        self._withdrawn: list[str] = []

    def add_rows(self, rows: DataFrame, skip_empty: bool = False) -> int:
        """Stage rows and return the row count. An empty file only serves to preserve the schema."""
        observation = Observation()
        observed_df = rows.observe(observation, F.expr("count(*) AS n_rows"))
        observed_df.write.parquet(self._staging.child("rows"), compression="snappy")
        n_rows = observation.get["n_rows"]
        if n_rows or not skip_empty:
            self._add_staged("rows")
        return n_rows

    def add_copies(self, source: Folder, names: Collection[str]) -> None:
        """Stage unmodified copies of files from another table."""
        if names:
            self._staging.create("copies")
            copy_files(source.spark, source.uri, self._staging.child("copies"), names)
            self._add_staged("copies")

    def add_files(self, write_fn: Callable[[str], Collection[str]]) -> None:
        """Call ``write_fn`` with a staging URI and add the files whose relative paths it returns."""
        for name in write_fn(self._staging.child("files")):
            self._added[self._staged(f"files/{name}")] = name

    def add_ledger_entries(self, ledger: str, entries: DataFrame) -> None:
        subfolder = f"ledger-{ledger}"
        entries.hint("rebalance").write.parquet(
            self._staging.child(subfolder), compression="snappy"
        )
        self._add_staged(subfolder, f"{LEDGERS}/{ledger}/")

    def withdraw(self, names: Collection[str]) -> None:
        self._withdrawn += names

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            manifest = {"add": self._added, "withdraw": self._withdrawn}
            self._staging.write_text("renames", json.dumps(manifest))
            self._table.move({self._staged("renames"): f"{_PENDING}/{self._receipt}"})
            finish_pending(self._table)
        self._staging.remove()

    def _add_staged(self, part: str, target_prefix: str = "") -> None:
        for name in self._staging.names(part):
            self._added[self._staged(f"{part}/{name}")] = target_prefix + name

    def _staged(self, relative_path: str) -> str:
        return f"{_STAGING}/{self._staging.name}/{relative_path}"


def finish_pending(table: Folder) -> None:
    """Apply all pending commit manifests. Idempotent and safe to run concurrently."""
    for manifest_name in table.names(_PENDING):
        manifest_json = table.read_text(f"{_PENDING}/{manifest_name}")
        if manifest_json is None:
            continue
        manifest = json.loads(manifest_json)
        _move(table, manifest["add"])
        # Use a separate archive folder per attempt to avoid conflicts with interrupted renames.
        # Its name ends in a timestamp because a rename may preserve a file's modification time.
        archive_path = (
            f"{REPLACED}/{manifest_name}-{uuid4().hex}@{time_ns() // 1_000_000}"
        )
        _move(
            table,
            {name: f"{archive_path}/{name}" for name in manifest["withdraw"]},
            missing_ok=True,
        )
        table.move({f"{_PENDING}/{manifest_name}": f"{_DONE}/{manifest_name}"})


def is_committed(table: Folder, load_id: str) -> bool:
    return table.exists(f"{_DONE}/{_receipt(load_id)}")


def list_committed_files(table: Folder, load_id: str) -> list[str]:
    """Return the names of the data files added by a committed load."""
    manifest_json = table.read_text(f"{_DONE}/{_receipt(load_id)}")
    if manifest_json is None:
        raise KeyError(f"{table.uri} has taken no load {load_id!r}")
    return [
        name
        for name in json.loads(manifest_json)["add"].values()
        if not name.startswith(LEDGERS)
    ]


def _move(table: Folder, renames: Mapping[str, str], missing_ok: bool = False) -> None:
    if len(renames) <= _MAX_DIRECT_RENAMES:
        table.move(renames, missing_ok)
    else:
        move_files(table.spark, table.uri, renames, missing_ok)


def _receipt(load_id: str) -> str:
    return _RECEIPT_PREFIX + quote(load_id, safe="")
