"""Output tables at fixed paths, which this library reads only after they are committed.

A table is a plain folder of Parquet or CSV files that any program can read. A rerun replaces it
using Spark's overwrite mode and writes a small commit file after the data. Concurrent writers are
not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeflow.runtime import files
from tradeflow.schemas import require_columns
from tradeflow.sources.csv_files import read_csv, write_csv

PARQUET, CSV = "parquet", "csv"

_COMMIT_FILE = "_COMMIT.json"

# Folder alongside a workspace's tables, with a marker file for each table this library wrote.
_TABLE_REGISTRY = "_tables"


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write. ``stamp`` is a writer-defined identifier of its inputs."""

    write_id: str
    file_format: str
    schema: str
    stamp: str | None = None


class Table:
    """A folder of data files that is considered complete once its commit file exists."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(
        self,
        df: DataFrame,
        file_format: str = PARQUET,
        stamp: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``, which must not read from this table."""
        if file_format != PARQUET and (file_format != CSV or partition_by):
            raise ValueError("a table is stored as Parquet or as unpartitioned CSV")
        register_table_folder(self.spark, self.folder)
        if self.current() is not None:
            # Invalidate the old commit first: Spark deletes files one by one, so it could outlive its data.
            files.replace(self.spark, self._commit_path, json.dumps(None).encode())
        if file_format == PARQUET:
            df.write.partitionBy(*partition_by).parquet(self.folder, mode="overwrite")
        else:
            write_csv(df, self.folder, mode="overwrite")
        commit = Commit(uuid4().hex, file_format, df.schema.json(), stamp)
        files.create(self.spark, self._commit_path, json.dumps(asdict(commit)).encode())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. If ``schema`` is given, validate and select only its columns."""
        commit = self.finished()
        stored_schema = StructType.fromJson(json.loads(commit.schema))
        if commit.file_format == CSV:
            df = read_csv(self.spark, self.folder, stored_schema)
        else:
            df = self.spark.read.schema(stored_schema).parquet(self.folder)
        if schema is None:
            return df
        require_columns(stored_schema, schema, self.folder)
        return df.select(*schema.names)

    def current(self) -> Commit | None:
        """Return the current commit, or None if the table is missing or partially written."""
        if not files.exists(self.spark, self._commit_path):
            return None
        metadata = json.loads(files.read_text(self.spark, self._commit_path))
        return metadata and Commit(**metadata)

    def finished(self) -> Commit:
        """Return the current commit, raising ``FileNotFoundError`` if there is none."""
        if (commit := self.current()) is None:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        return commit

    @property
    def _commit_path(self) -> str:
        return f"{self.folder}/{_COMMIT_FILE}"


@dataclass(frozen=True)
class Workspace:
    """A folder of output tables used to pass results to downstream jobs."""

    spark: SparkSession
    folder: str
    stamp: str | None = None

    def path(self, name: str) -> str:
        """Return the path of the named workspace entry."""
        return f"{self.folder.rstrip('/')}/{name}"

    def section(self, name: str) -> Workspace:
        """Return a nested workspace for one job, to avoid table name collisions between jobs."""
        return Workspace(self.spark, self.path(name), self.stamp)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, recording the workspace's stamp in its commit, and read it back."""
        table = self.table(name)
        table.write(df, file_format, self.stamp, partition_by)
        return table.read()


def register_table_folder(spark: SparkSession, folder: str) -> None:
    """Register a table's folder before its first write, rejecting non-empty unregistered folders.

    This prevents a mistyped output path from overwriting files that this library did not write.
    """
    parent, _, name = files.qualify_path(spark, folder).rpartition("/")
    marker_path = f"{parent}/{_TABLE_REGISTRY}/{name}"
    if not files.exists(spark, marker_path):
        if files.list_child_names(spark, folder):
            raise FileExistsError(
                f"{folder} holds files that this library did not write"
            )
        files.create(spark, marker_path, b"")
