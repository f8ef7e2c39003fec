"""A warehouse table backed by plain Parquet, where every write goes to a new directory.

Overwriting Parquet in place loses data if the job fails midway, and rewrites the whole table to
change a few rows. Instead, each write stores only its own rows, and reads filter out superseded
rows with an anti-join (merge-on-read). Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.keyed import anti_join, semi_join, build_join_condition
from tillhouse.operators.ranges import build_key_range_filter
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import INT, TEXT, TableSpec, schema
from tillhouse.storage.loads import (
    APPEND,
    BUNDLE,
    CHANGES,
    COMPACT,
    DELETE,
    REPLACE,
    UPSERT,
    Load,
    LoadCatalog,
)

log = logging.getLogger(__name__)

# Bundle after this many writes so that ten-minute loads don't accumulate small files.
MAX_SMALL_LOADS = 48
# Below this size, a full scan is cheaper than computing key ranges for data skipping.
LARGE_TABLE_BYTES = 16 * 2**20

# Metadata columns that identify the load that wrote each row.
_LOAD_METADATA_SCHEMA = schema(_load_no=INT, _kind=TEXT)


class Table:
    """Reads and writes a single table. A table that was never written reads as empty.

    DataFrames are snapshots of the table at read time. Every write returns the rows it stored.
    Writes with a ``label`` are idempotent: a retry skips the write and returns the rows that were
    originally stored.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._loads = LoadCatalog(spark, path)
        self._fields = [*spec.schema, *spec.audit]

    def exists(self) -> bool:
        return bool(self._loads.current())

    def read(self, *, audit: bool = False) -> DataFrame:
        """Return the current rows, including the audit columns if ``audit`` is set."""
        df = self._current_rows(self._loads.current())
        return (
            df.drop(*_LOAD_METADATA_SCHEMA.names)
            if audit
            else df.selectExpr(*self.spec.columns)
        )

    def candidates(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows to join with ``batch_df``: all key matches, and possibly others.

        For large tables, only the files and pages within the batch's key ranges are read.
        """
        if not self._is_large():
            return self.read()
        key_cols = self.spec.key
        keys_df = self._typed(batch_df, self.spec.key)
        loads = self._loads.current()
        pruned_df = self._scan(loads).filter(
            build_key_range_filter(keys_df, key_cols[0])
        )
        df = semi_join(
            pruned_df, keys_df.distinct(), key_cols, null_is_key=self.spec.null_is_key
        )
        if any(load.changes_keys for load in loads):
            # The matches include all upserts and deletes for these keys, so one scan is enough.
            change_no = F.when(F.col("_kind").isin(UPSERT, DELETE), F.col("_load_no"))
            df = df.withColumn(
                "_changed", F.max(change_no).over(Window.partitionBy(*key_cols))
            ).filter(
                f"NOT _kind <=> '{DELETE}' AND coalesce(_load_no, 0) >= coalesce(_changed, 0)"
            )
        return df.selectExpr(*self.spec.columns)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Input keys must be unique."""
        df = materialize(df) if self._is_large() else df
        existing_df = self.candidates(df)
        return anti_join(
            df, existing_df, self.spec.key, null_is_key=self.spec.null_is_key
        )

    def stored_columns(self) -> list[str]:
        """Return the column names in the Parquet files, excluding metadata and audit columns."""
        hidden_cols = {
            *_LOAD_METADATA_SCHEMA.names,
            *(field.name for field in self.spec.audit),
        }
        file_cols = self.spark.read.parquet(
            self._loads.data_of(self._loads.current()[0])
        ).columns
        return [name for name in file_cols if name not in hidden_cols]

    def last_label(self, *, ignoring: str) -> str | None:
        """Return the label of the latest load that changed data, skipping label ``ignoring``."""
        for load in reversed(self._loads.attempted()):
            is_rewrite = load.kind in (COMPACT, BUNDLE, CHANGES)
            if (
                not is_rewrite
                and load.label != ignoring
                and self._loads.is_finished(load)
            ):
                return load.label
        return None

    def create(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            self.replace(self.read())

    def adopt(self, parquet_path: str) -> None:
        """Register existing Parquet data as the table's content without copying or modifying it."""
        self._loads.adopt(parquet_path)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df``. Readers see the old data until the write commits."""
        return self._write(REPLACE, df, label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` without checking for existing keys."""
        self._bundle_if_due()
        return self._write(APPEND, df, label)

    def insert_if_absent(self, df: DataFrame, label: str = "") -> DataFrame:
        """Insert rows with new keys, leaving existing rows unchanged. See ``unseen``."""
        return self.append(self.unseen(df), label)

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Insert ``df``, replacing existing rows with the same key. Input keys must be unique."""
        self._bundle_if_due()
        return self._write(UPSERT, df, label)

    def delete(self, keys_df: DataFrame, label: str = "") -> DataFrame:
        """Delete the rows with the given keys."""
        self.create()
        self._bundle_if_due()
        return self._write(DELETE, keys_df, label)

    def compact(self) -> None:
        """Compact all loads into one so that reads are plain scans. Never runs automatically."""
        self._write(COMPACT, self._clustered(self.read(audit=True)), "")

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned load directories, safe to delete when no job is running."""
        obsolete = set(self._loads.attempted()) - set(self._loads.current())
        return sorted(map(self._loads.folder_of, obsolete))

    def _current_rows(self, loads: list[Load]) -> DataFrame:
        """Return the stored rows that have not been superseded by a later upsert or delete."""
        df = self._scan([load for load in loads if load.kind != DELETE])
        change_loads = [
            load
            for load in loads
            if load.kind == CHANGES or load.changes_keys and load != loads[0]
        ]
        if not change_loads:
            return df
        keys_match = build_join_condition(
            "stored", "changed", self.spec.key, null_is_key=self.spec.null_is_key
        )
        is_later = F.expr("changed._load_no > coalesce(stored._load_no, 0)")
        stored_df = df.filter(f"NOT _kind <=> '{DELETE}'").alias("stored")
        changes_df = (
            self._scan(change_loads)
            .filter(f"NOT _kind <=> '{APPEND}'")
            .alias("changed")
        )
        return stored_df.join(changes_df, keys_match & is_later, "left_anti")

    def _is_large(self) -> bool:
        folders = (
            Folder(self.spark, self._loads.data_of(load))
            for load in self._loads.current()
        )
        return any(
            size > LARGE_TABLE_BYTES for size in accumulate(map(Folder.size, folders))
        )

    def _scan(self, loads: list[Load]) -> DataFrame:
        read_schema = StructType([*self._fields, *_LOAD_METADATA_SCHEMA])
        df = self.spark.read.schema(read_schema).parquet(
            *map(self._loads.data_of, loads)
        )
        return df if loads else df.limit(0)

    def _write(self, kind: str, df: DataFrame, label: str) -> DataFrame:
        required_cols = list(self.spec.key) if kind == DELETE else self.spec.columns
        if label and (load := self._loads.find(kind, label)):
            log.info("%s: %s was written before", self.spec.name, load.name)
            return self._scan([load]).selectExpr(*required_cols)

        load = self._loads.new(kind, label)
        df = self._typed(
            df, required_cols if kind == DELETE else {*required_cols, *df.columns}
        )
        self._store(
            load, df.withColumns({"_load_no": F.lit(load.number), "_kind": F.lit(kind)})
        )
        written_df = self._scan([load]).selectExpr(*required_cols)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %s of %d rows", self.spec.name, kind, written_df.count())
        return written_df

    def _store(self, load: Load, df: DataFrame) -> None:
        if self.spec.sort_by and load.kind != DELETE:
            df = df.sortWithinPartitions(*self.spec.sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._loads.folder_of(load))

    def _typed(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Select the table columns listed in ``columns`` and cast them to their declared types."""
        types = {field.name: field.dataType.simpleString() for field in self._fields}
        casts = (
            f"CAST({name} AS {types[name]}) AS {name}"
            for name in types
            if name in columns
        )
        return df.selectExpr(*casts)

    def _bundle_if_due(self) -> None:
        """Bundle only recent small loads when due, so the cost doesn't grow with table size."""
        newest_first = self._loads.current()[::-1]
        small_loads = list(
            takewhile(lambda load: load.kind in (APPEND, UPSERT, DELETE), newest_first)
        )
        if len(small_loads) >= MAX_SMALL_LOADS:
            kind = CHANGES if any(load.changes_keys for load in small_loads) else BUNDLE
            bundle = self._loads.new(kind, str(small_loads[-1].number))
            self._store(bundle, self._clustered(self._scan(small_loads)))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition so files cover narrow ``sort_by`` ranges. The key splits skewed dates."""
        return df.repartitionByRange(
            *dict.fromkeys((*self.spec.sort_by, *self.spec.key))
        )
