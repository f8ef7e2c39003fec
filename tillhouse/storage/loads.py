"""Track a table's loads, stored as one numbered Parquet folder per write::

    raw/raw_sales/00000001-replace-/     full table contents at that time
    raw/raw_sales/00000002-upsert-/      rows that supersede earlier rows with the same key
    raw/raw_sales/00000003-delete-/      tombstones for deleted keys
    raw/raw_sales/00000050-changes-2/    upserts and deletes from load 2 onward, compacted
    dds/fact_sales/00000002-append-/     appended rows
    dds/fact_sales/00000050-bundle-2/    appends from load 2 onward, compacted

A load is committed once Spark writes its ``_SUCCESS`` marker, and is immutable afterwards.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.runtime.folders import Folder

ADOPT = "adopt"
REPLACE = "replace"
COMPACT = "compact"
APPEND = "append"
UPSERT = "upsert"
DELETE = "delete"
BUNDLE, CHANGES = "bundle", "changes"

_LOAD_NAME_PATTERN = re.compile(r"(\d{8})-([a-z]+)-([\w.-]*)")
_SUCCESS_MARKER = "_SUCCESS"
_LOCATION_FILE = "_LOCATION"


@dataclass(frozen=True)
class Load:
    """A single write to a table."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.label}"

    @property
    def changes_keys(self) -> bool:
        return self.kind in (UPSERT, DELETE, CHANGES)

    def covers(self, earlier_load: Load) -> bool:
        """Return whether this load supersedes ``earlier_load``."""
        if self.kind in (BUNDLE, CHANGES):
            return earlier_load.number >= int(self.label)
        return self.kind in (ADOPT, REPLACE, COMPACT)


class LoadCatalog:
    """Lists and names the loads in a table's folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)

    def attempted(self) -> list[Load]:
        """List all loads, including uncommitted ones, oldest first."""
        matches = filter(None, map(_LOAD_NAME_PATTERN.fullmatch, self._folder.names()))
        return [Load(int(match[1]), match[2], match[3]) for match in matches]

    def current(self) -> list[Load]:
        """List the committed loads that have not been superseded, oldest first."""
        loads: list[Load] = []
        for load in reversed(self.attempted()):
            if not (loads and loads[-1].covers(load)) and self.is_finished(load):
                loads.append(load)
        return loads[::-1]

    def is_finished(self, load: Load) -> bool:
        return self._folder.has(f"{load.name}/{_SUCCESS_MARKER}")

    def find(self, kind: str, label: str) -> Load | None:
        """Return the committed load with the given kind and label, or None."""
        attempts = (
            load
            for load in self.attempted()
            if (load.kind, load.label) == (kind, label)
        )
        return next(filter(self.is_finished, attempts), None)

    def new(self, kind: str, label: str = "") -> Load:
        """Return a new load with the next sequence number."""
        load = Load(
            max((load.number for load in self.attempted()), default=0) + 1, kind, label
        )
        if not _LOAD_NAME_PATTERN.fullmatch(load.name):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        return load

    def adopt(self, parquet_path: str) -> None:
        """Register external Parquet data as a load without copying it."""
        folder = Folder(self._spark, self.folder_of(self.new(ADOPT)))
        folder.write_note(_LOCATION_FILE, Folder(self._spark, parquet_path).absolute())
        folder.write_note(_SUCCESS_MARKER)

    def folder_of(self, load: Load) -> str:
        return f"{self._path}/{load.name}"

    def data_of(self, load: Load) -> str:
        """Return the path to the load's Parquet data."""
        if load.kind == ADOPT:
            return self._folder.read_note(f"{load.name}/{_LOCATION_FILE}")
        return self.folder_of(load)
