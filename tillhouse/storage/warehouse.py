"""The warehouse: a root directory with tables stored at ``<root>/<layer>/<table>``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.schemas import WAREHOUSE_TABLES, TableSpec
from tillhouse.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Provides access to tables. All state is stored under ``root``, so any session can resume."""

    spark: SparkSession
    root: str

    @property
    def csv_folder(self) -> str:
        """The default landing directory for CSV files."""
        return f"{self.root}/drop/csv"

    @property
    def document_folder(self) -> str:
        """The default landing directory for documents."""
        return f"{self.root}/drop/documents"

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint directory for a job."""
        return f"{self.root}/progress/{job_name}"

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def exists(self) -> bool:
        """Return whether any warehouse table exists."""
        return any(self.table(spec).exists() for spec in WAREHOUSE_TABLES)

    def has_drop_folders(self) -> bool:
        folders = (self.csv_folder, self.document_folder)
        return all(Folder(self.spark, path).exists() for path in folders)

    def create(self) -> None:
        """Create any missing landing directories and tables, leaving existing ones unchanged."""
        for path in (self.csv_folder, self.document_folder):
            Folder(self.spark, path).create()
        run_in_parallel(
            self.spark, *(self.table(spec).create for spec in WAREHOUSE_TABLES)
        )

    def describe(self) -> DataFrame:
        """Return the layer, stored columns and row count of each existing warehouse table."""
        tables = [
            table for table in map(self.table, WAREHOUSE_TABLES) if table.exists()
        ]
        if not tables:
            raise FileNotFoundError(f"there is no warehouse at {self.root}")
        return union_all(
            table.read().select(
                F.lit(table.spec.name).alias("table_name"),
                F.lit(table.spec.layer).alias("layer"),
                F.lit(",".join(table.stored_columns())).alias("column_names"),
                F.count("*").alias("row_count"),
            )
            for table in tables
        )

    def register_views(self) -> None:
        """Register a snapshot of each warehouse table as a temp view with the same name."""
        for spec in WAREHOUSE_TABLES:
            self.read(spec).createOrReplaceTempView(spec.name)
